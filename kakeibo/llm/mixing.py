"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.storage import free_name, saved


def poisson_steps(rate: float) -> list[float]:
    """P(N <= 0), P(N <= 1), ... of a Poisson distribution, until the rest is below 1e-15."""
    if not rate > 0:
        return [1.0]
    top = int(rate + 12 * np.sqrt(rate) + 30)
    log_p = np.arange(top + 1) * np.log(rate) - rate - np.concatenate([[0], np.cumsum(np.log(np.arange(1, top + 1)))])
    return np.minimum(np.cumsum(np.exp(log_p)), 1.0).tolist()


def source_rates(
    docs: DataFrame, source_col: str, text_col: str, weights: dict[str, float] | None, smoothing: float, epochs: float
) -> DataFrame:
    """Per source: characters held, target share, and the mean number of times each document is to appear."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.char_length(text_col), F.lit(0)).cast("double")).alias("chars")
    )
    if weights is None:
        wanted = F.pow("chars", F.lit(smoothing))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        wanted = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.withColumn("wanted", F.when(F.col("chars") > 0, wanted).otherwise(0.0))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("wanted").alias("all_wanted"))
    share = F.try_divide("wanted", "all_wanted")
    rate = F.coalesce(F.lit(epochs) * share * F.try_divide("all_chars", "chars"), F.lit(0.0))
    return sizes.join(F.broadcast(total)).select("source", "chars", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    smoothing: float = 0.7,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeat or leave out documents so that the sources meet target shares of the text, in random order.

    ``weights`` gives each source's share of the characters (any scale;
    sources not named get none).  Without it a source that holds ``c``
    characters gets a share in proportion to ``c ** smoothing``, which raises
    small sources.  The whole mix has about ``epochs`` times the input's
    characters.

    Each document appears N times, N drawn from a Poisson distribution with
    its source's mean rate by inverting it at a number hashed from the seed,
    the id and the text, so a rerun repeats the draw.  ``copy`` numbers the
    appearances from 1 (an existing column of that name is replaced).  Rows
    are dealt to random partitions and sorted by a random key there, which is
    a global shuffle without sampling.

    A null source is a source of its own (only without ``weights``).  Sources
    whose texts are all null or empty hold no characters and are left out.
    Rows that repeat are drawn alike.  An empty table gives an empty table.
    """
    docs = docs.drop("copy") if "copy" not in (id_col, text_col, source_col) else docs
    key, steps, draw, times = (free_name(docs, n) for n in ("_mix_source", "_steps", "_draw", "_times"))

    def with_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({key: frame["source"], steps: [poisson_steps(r) for r in frame["rate"]]})

    rates = source_rates(docs, source_col, text_col, weights, smoothing, epochs)
    rates = saved(rates.mapInPandas(with_steps, f"`{key}` string, `{steps}` array<double>"), "mix-rates")
    even = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) * F.lit(2.0**-53)
    drawn = docs.join(rates, docs[source_col].eqNullSafe(rates[key])).withColumn(draw, even)
    drawn = drawn.withColumn(times, F.expr(f"size(filter(`{steps}`, step -> step <= `{draw}`))")).where(F.col(times) > 0)
    copies = drawn.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias("copy"))
    order = free_name(copies, "_order")
    copies = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("copy"), F.col(text_col)))
    return copies.repartition(order).sortWithinPartitions(order).drop(order)
