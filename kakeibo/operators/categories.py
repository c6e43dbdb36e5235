"""Category suggestions for ledger rows, learned from the rows that have a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.text import trimmed_or_null
from kakeibo.session import stored

#: A clue's own rows count against this many rows with the whole ledger's mix of categories.
PRIOR_ROWS = 2.0


def _clues() -> Column:
    """What a row says about its category: its names, its account with the flow, and each word of its content."""
    text = lambda name: F.lower(trimmed_or_null(F.col(name)))
    whole = [F.struct(F.lit(name).alias("kind"), text(name).alias("value")) for name in ("category_name", "category2_name", "content")]
    account = F.struct(F.lit("account").alias("kind"), F.concat_ws(" ", text("account_name"), F.upper("flow_type")).alias("value"))
    words = F.array_distinct(F.split(F.coalesce(text("content"), F.lit("")), r"\p{IsWhite_Space}+"))
    words = F.transform(words, lambda word: F.struct(F.lit("word").alias("kind"), word.alias("value")))
    return F.filter(F.concat(F.array(*whole, account), words), lambda clue: clue["value"] != "")


def suggest_categories(ledger: DataFrame) -> DataFrame:
    """A category id for every row without one, with the clue that it rests on.

    Each clue (a category name, a second category, a content, a word of it, an
    account with its flow) stands for the category that most rows with it have;
    the smaller id wins a tie.  Its ``confidence`` is that category's share,
    drawn towards the share in the whole ledger where few rows have the clue.
    A row takes its most confident clue.

    Returns ``id``, ``category_id``, ``confidence`` (0 to 1), ``clue_kind``,
    ``clue`` and ``learned_from`` (categorised rows with the clue).  A row whose
    clues are all unknown gets the ledger's most frequent category, without a
    clue.  If no row has a category, all suggestions are NULL.

    Rows are counted before they are shuffled, so a frequent clue is no burden.
    """
    known = ledger.where(F.col("category_id").isNotNull())
    overall = known.groupBy("category_id").agg(F.count("*").alias("n"))
    shares = stored(overall.select("category_id", (F.col("n") / overall.agg(F.sum("n")).scalar()).alias("share")), "category-shares")

    counts = known.select("category_id", F.explode(_clues()).alias("clue")).groupBy("clue", "category_id").agg(F.count("*").alias("n"))
    best = F.max_by(F.struct("category_id", "n"), F.struct("n", -F.col("category_id")))
    rules = counts.groupBy("clue").agg(best.alias("best"), F.sum("n").alias("learned_from"))
    rules = rules.select("clue", "best.*", "learned_from").join(shares, "category_id")
    confidence = (F.col("n") + PRIOR_ROWS * F.col("share")) / (F.col("learned_from") + PRIOR_ROWS)
    rules = stored(rules.select("clue", "category_id", confidence.alias("confidence"), "learned_from"), "category-clues")

    open_rows = ledger.where(F.col("category_id").isNull())
    chosen = F.struct("confidence", "learned_from", "clue", "category_id")
    found = open_rows.select("id", F.explode(_clues()).alias("clue")).join(rules, "clue").groupBy("id").agg(F.max(chosen).alias("best"))
    usual = shares.agg(F.max(F.struct("share", (-F.col("category_id")).alias("minus_id"))).alias("usual"))
    return open_rows.select("id").join(found, "id", "left").crossJoin(F.broadcast(usual)).select(
        "id",
        F.coalesce("best.category_id", -F.col("usual.minus_id")).alias("category_id"),
        F.coalesce("best.confidence", "usual.share").alias("confidence"),
        F.col("best.clue.kind").alias("clue_kind"),
        F.col("best.clue.value").alias("clue"),
        F.coalesce("best.learned_from", F.lit(0)).alias("learned_from"),
    )
