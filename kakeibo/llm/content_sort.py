"""Exact duplicates found by sorting texts by content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.llm.storage import free_name, saved, shuffle_partitions

#: White space that does not count when texts are compared.
SPACES = " \t\n\v\f\r"
#: Characters of the text that lead the sort key; the splitters sampled from the keys stay this small.
LEAD = 32


def normalised(text: Column) -> Column:
    """``text`` without any ASCII white space; null counts as empty."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row of ``docs``.

    Texts are equal when they are identical without ASCII white space.  Of
    equal texts the one with the most characters as written stays, then the
    smallest id; ``kept`` marks it.  Rows are range-partitioned by content
    with sampled splitters and sorted externally, so equal texts become
    neighbours and are compared in full.

    A text with more rows than a fair share of a partition is settled
    beforehand by a grouped count, which sums up before the shuffle; its rows
    are then dealt out over all its neighbours' partitions.  At most four such
    texts per shuffle partition can exist, so that table is broadcast.

    Null texts are empty texts and equal each other.  Null ids come last among
    ties.  Rows that repeat an id are kept or dropped together.  An empty table
    gives an empty table.  Existing columns of the four names are replaced.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    docs = docs.drop(*(c for c in added if c not in (id_col, text_col)))
    sha, chars, lead, salt = (free_name(docs, n) for n in ("_sha", "_chars", "_lead", "_salt"))
    hot_sha, hot_keep, hot_size = (free_name(docs, n) for n in ("_hot_sha", "_hot_keep", "_hot_size"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumns({sha: F.unhex(F.sha2(normalised(F.col(text_col)), 256)), chars: F.char_length(text)})

    share = F.greatest(F.lit(1000), F.expr(f"total / {4 * shuffle_partitions(docs)}"))
    counts = keyed.groupBy(F.col(sha).alias(hot_sha)).agg(
        F.max_by(id_col, F.struct(F.col(chars), F.col(id_col).isNotNull(), -F.col(id_col))).alias(hot_keep),
        F.count("*").alias(hot_size),
    )
    large = counts.where(F.col(hot_size) > 1000)
    hot = saved(large.join(docs.agg(F.count("*").alias("total"))).where(F.col(hot_size) > share).drop("total"), "hot")

    keyed = keyed.join(F.broadcast(hot), F.col(sha) == F.col(hot_sha), "left").withColumns({
        lead: F.left(normalised(F.col(text_col)), F.lit(LEAD)),
        salt: F.when(F.col(hot_size).isNotNull(), F.xxhash64(id_col)).otherwise(F.lit(0)),
    })
    ranged = keyed.repartitionByRange(shuffle_partitions(docs), lead, sha, salt)
    same = Window.partitionBy(lead, sha, salt, normalised(F.col(text_col)))
    best = same.orderBy(F.col(chars).desc(), F.col(id_col).asc_nulls_last())
    found = ranged.withColumns({
        "keep_id": F.first(id_col).over(best),
        "group_size": F.count("*").over(same),
        "text_sha256": F.lower(F.hex(sha)),
    })
    settled = F.col(hot_size).isNotNull()
    return found.withColumns({
        "keep_id": F.when(settled, F.col(hot_keep)).otherwise(F.col("keep_id")),
        "group_size": F.when(settled, F.col(hot_size)).otherwise(F.col("group_size")),
    }).withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))).select(*docs.columns, *added)
