"""Near-duplicate vectors by counting collisions on many one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.components import connected_components
from kakeibo.llm.storage import saved

#: Random directions, and how many of them, where a vector lies farthest out, are combined into its lines.
DIRECTIONS, OUTERMOST = 128, 8
#: Lines combine so many directions: a line is the sum of three signed directions.
COMBINED = 3
#: Share of the pairs exactly at the threshold that the collision count and the window may lose.
MAY_LOSE = 0.005
#: Vectors of one group that are compared with others at a time.
BLOCK = 256


def outer_lines(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines on which each vector lies far out, its places on them, and its sides on all directions, 64 to a number.

    All signed sums of three of the directions are lines; a vector lies
    farthest out on those that combine its own largest projections.  Near the
    middle of a line everything collides; far out only close vectors do.
    """
    directions = np.random.default_rng(11).normal(size=(unit.shape[1], DIRECTIONS))
    projected = unit @ directions
    outer = np.sort(np.argsort(-np.abs(projected), axis=1, kind="stable")[:, :OUTERMOST], axis=1)
    place = np.take_along_axis(projected, outer, 1)
    signed = outer * 2 + (place > 0)
    sets = np.array(list(combinations(range(min(OUTERMOST, DIRECTIONS)), COMBINED)))
    lines = np.zeros((len(unit), len(sets)), np.int64)
    for i in range(COMBINED):
        lines = lines * (2 * DIRECTIONS) + signed[:, sets[:, i]]
    sides = np.packbits(projected > 0, axis=1).view(np.int64)
    return lines, np.abs(place)[:, sets].sum(2) / math.sqrt(COMBINED), sides


def calibrated(size: int, cosine: float, pairs: int = 4000) -> tuple[float, int]:
    """The window and the least number of collisions that keep all but ``MAY_LOSE`` of pairs at ``cosine``, on drawn pairs."""
    draw = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = unit(draw.normal(size=(pairs, size))), draw.normal(size=(pairs, size))
    b = unit(b - (a * b).sum(1, keepdims=True) * a) if size > 1 else a
    (lines_a, at_a, _), (lines_b, at_b, _) = outer_lines(a), outer_lines(cosine * a + math.sqrt(1 - cosine**2) * b)
    apart = np.where(lines_a[:, :, None] == lines_b[:, None, :], np.abs(at_a[:, :, None] - at_b[:, None, :]), np.inf).min(2)
    window = float(np.quantile(apart[np.isfinite(apart)], 0.999))
    return window, max(1, int(np.quantile((apart <= window).sum(1), MAY_LOSE, method="lower")))


def _cosine(a: str, b: str) -> Column:
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (s, x) -> s + x)")


def _links_in_block(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compare all vectors of one block with all of another, or with each other where there is only one."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("second")
        unit, split, none = np.stack(rows["unit"].to_numpy()), int((~rows["second"]).sum()), np.iinfo(np.int64).max
        alone = rows["a"].iat[0] == rows["b"].iat[0] and rows["i"].iat[0] == rows["j"].iat[0]
        above, below = (slice(None), slice(None)) if alone else (slice(0, split), slice(split, None))
        linked = unit[above] @ unit[below].T >= cosine
        if alone:
            np.fill_diagonal(linked, False)
        low, before = rows["node"].to_numpy().copy(), None
        while before is None or (low != before).any():  # the smallest node that each one reaches within the blocks
            before = low.copy()
            low[above] = np.minimum(low[above], np.where(linked, low[below], none).min(1, initial=none))
            low[below] = np.minimum(low[below], np.where(linked, low[above][:, None], none).min(0, initial=none))
        links = linked.sum(1) if alone else np.concatenate([linked.sum(1), linked.sum(0)])
        return pd.DataFrame({"id": rows["id"].to_numpy(), "node": rows["node"].to_numpy(), "low": low, "own": links})[links > 0]

    return compared


def similar_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` (above 0), in double precision.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is its own id).

    Each vector takes its place on the one-dimensional projections where it
    lies far out.  Vectors that collide there within a window, often enough,
    and lie on the same side of most other projections, are compared exactly.
    Window and count are calibrated on drawn pairs so that over 99 % of the
    pairs right at the threshold are found, and more of the closer ones.  The
    sides travel with the places, so chance collisions, whose number grows
    with the square of the table, end where they are met and are never written.

    Vectors within the threshold's angle of a common centre form two balls.
    Those within half that angle are all linked with each other, so they are
    counted and not written out as pairs; the others form the shell.  Two
    balls are compared by their centres, and vector by vector, in blocks that
    return only counts, where that leaves doubt.

    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, and so do vectors of different lengths.  Rows with a null id have
    null links and component.  Ids are integers; repeated ids are one vector
    (any of its rows).  An empty table gives an empty table.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("unit"))
    sound = rows.where("id is not null and size(unit) > 0 and forall(unit, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sound = sound.where("exists(unit, x -> x <> 0)")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                sizes = pa.compute.list_value_length(part.column(1)).to_numpy(zero_copy_only=False)
                for size in np.unique(sizes):
                    own = part.filter(pa.array(sizes == size))
                    unit = own.column(1).flatten().to_numpy().reshape(-1, size)
                    unit = unit / np.abs(unit).max(1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    lines, places, sides = outer_lines(unit)
                    lists = [
                        pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                        for x in (unit, lines * 4096 + size % 4096, places.astype(np.float32), sides)]
                    yield pa.RecordBatch.from_arrays([own.column(0), *lists], ["id", "unit", "lines", "places", "sides"])

    first = sound.select(F.size("unit")).first()
    window, least = calibrated(first[0], cosine) if first else (0.0, 1)
    schema = "id bigint, unit array<double>, lines array<bigint>, places array<float>, sides array<bigint>"
    sound = saved(sound.dropDuplicates(["id"]).mapInArrow(placed, schema), "projections")
    on_lines = sound.select("id", F.explode("lines").alias("line"))
    units = sound.select("id", "unit")
    angle = math.acos(cosine)

    def nearest(centres: DataFrame) -> DataFrame:
        """The centre that most of a vector's lines propose (``line``, ``centre``), if the vector is close enough to it."""
        proposed = on_lines.join(centres, "line").where("centre < id").groupBy("id", "centre").count()
        proposed = proposed.groupBy("id").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("centre"))
        near = proposed.join(units, "id").join(units.select(F.col("id").alias("centre"), F.col("unit").alias("middle")), "centre")
        near = near.select("id", "centre", F.acos(F.least(F.lit(1.0), _cosine("unit", "middle"))).alias("radius"))
        return saved(near.where(F.col("radius") <= angle), "near-centres")

    # Centres are vectors that others lie close to and that have no centre themselves; all others then choose among them.
    near = nearest(on_lines.groupBy("line").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last").drop("last"))
    centres = saved(near.select("centre").distinct().join(near.select(F.col("id").alias("centre")), "centre", "left_anti"), "centres")
    near = nearest(on_lines.join(centres, on_lines["id"] == centres["centre"]).groupBy("line").agg(F.min("centre").alias("centre")))
    near = near.join(centres.select(F.col("centre").alias("id")), "id", "left_anti").withColumn("shell", F.col("radius") > angle / 2 - 1e-9)

    # A ball is named by its smallest vector, which is the centre unless it is a shell.
    names = near.groupBy("centre", "shell").agg(F.min("id").alias("low"), F.count("*").alias("n"), F.max("radius").alias("radius"))
    shells = names.where("shell").select(F.col("low").alias("ball"), "centre", "n", "radius", "shell")
    cores = units.select("id").join(near.select("id"), "id", "left_anti").join(names.where("not shell"), F.col("id") == F.col("centre"), "left")
    cores = cores.select(
        F.col("id").alias("ball"), F.col("id").alias("centre"), (F.coalesce("n", F.lit(0)) + 1).alias("n"),
        F.coalesce("radius", F.lit(0.0)).alias("radius"), F.lit(False).alias("shell"))
    balls = saved(cores.union(shells), "balls")
    inside = near.join(balls.where("n > 1 or shell").select("ball", "centre", "shell"), ["centre", "shell"]).select("id", "ball")
    members = saved(inside.union(balls.where("not shell").select("ball", "ball")), "ball-members")

    # Two vectors at an angle differ in their sides on that share of the directions; twice the root is four deviations or more.
    allowed = DIRECTIONS * angle / math.pi + 2 * math.sqrt(DIRECTIONS)
    about = balls.join(sound.select(F.col("id").alias("centre"), "sides"), "centre").select(
        "ball", "n", (F.col("radius") * DIRECTIONS / math.pi).cast("float").alias("spare"),
        *(F.col("sides")[i].alias(f"sides_{i}") for i in range(DIRECTIONS // 64)))
    spans = sound.select("id", "lines", "places").join(members.join(about, "ball"), "id")
    spans = spans.select(*about.columns, F.explode(F.arrays_zip("lines", "places")).alias("at"))
    spans = spans.select(*about.columns, F.col("at.lines").alias("line"), F.col("at.places").alias("low"), F.col("at.places").alias("high"))
    same = ["line", *about.columns]
    joint = spans.where("n > 1").groupBy(*same).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    spans = spans.where("n = 1").select(*same, "low", "high").union(joint).drop("n")
    a, b = spans.alias("a"), spans.alias("b")
    meet = (F.col("a.line") == F.col("b.line")) & (F.col("a.ball") < F.col("b.ball"))
    differ = sum(F.bit_count(F.col(f"a.sides_{i}").bitwiseXOR(F.col(f"b.sides_{i}"))) for i in range(DIRECTIONS // 64))
    meet &= differ <= F.col("a.spare") + F.col("b.spare") + allowed
    meet &= (F.col("a.low") - window <= F.col("b.high")) & (F.col("b.low") - window <= F.col("a.high"))
    pairs = a.join(b, meet).groupBy(F.col("a.ball").alias("a"), F.col("b.ball").alias("b")).count().where(F.col("count") >= least)
    own = shells.select(F.least("ball", "centre").alias("a"), F.greatest("ball", "centre").alias("b")).union(shells.select("ball", "ball"))
    pairs = saved(pairs.select("a", "b").union(own).distinct(), "ball-pairs")

    centred = balls.join(units.withColumnRenamed("id", "centre"), "centre")
    side = lambda x: centred.select(F.col("ball").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "radius", "shell", "unit")))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("cosine", _cosine("unit_a", "unit_b")).where("cosine is not null")
    apart, reach = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine"))), F.col("radius_a") + F.col("radius_b")
    single = (F.col("n_a") == 1) & (F.col("n_b") == 1) & ~F.col("shell_a") & ~F.col("shell_b")
    verdict = F.when(single, F.when(F.col("cosine") >= cosine, "all").otherwise("none"))
    verdict = verdict.when(apart - reach > angle + 1e-9, "none")
    verdict = verdict.when((apart + reach <= angle - 1e-9) & ~F.col("shell_a") & ~F.col("shell_b"), "all").otherwise("some")
    pairs = saved(pairs.select("a", "b", "n_a", "n_b", verdict.alias("verdict")).where("verdict <> 'none'"), "linked-balls")

    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    doubtful = pairs.where("verdict = 'some'").withColumn("i", F.explode(F.sequence(F.lit(1), blocks("n_a"))))
    doubtful = doubtful.withColumn("j", F.explode(F.sequence(F.lit(1), blocks("n_b")))).where("a < b or i <= j").select("a", "i", "b", "j")
    dealt = members.join(balls.select("ball", "n", "shell"), "ball").join(units, "id").select(
        "ball", (F.pmod(F.xxhash64("id"), blocks("n")) + 1).cast("int").alias("block"), "id", "unit",
        F.when(F.col("shell"), F.col("id")).otherwise(F.col("ball")).alias("node"))
    first = doubtful.join(dealt, (F.col("a") == F.col("ball")) & (F.col("i") == F.col("block"))).withColumn("second", F.lit(False))
    second = doubtful.where("a < b or i < j").join(dealt, (F.col("b") == F.col("ball")) & (F.col("j") == F.col("block")))
    both = first.union(second.withColumn("second", F.lit(True))).drop("ball", "block")
    exact = both.groupBy("a", "i", "b", "j").applyInPandas(_links_in_block(cosine), "id bigint, node bigint, low bigint, own bigint")
    exact = saved(exact, "vector-links")

    whole = pairs.where("verdict = 'all'")
    by_ball = whole.select(F.col("a").alias("ball"), F.col("n_b").alias("n")).union(whole.select("b", "n_a"))
    by_ball = by_ball.union(balls.select("ball", F.when(F.col("shell"), 0).otherwise(F.col("n") - 1))).groupBy("ball").agg(F.sum("n").alias("of_ball"))
    by_id = exact.groupBy("id").agg(F.sum("own").alias("own"))
    components = connected_components(whole.select("a", "b").union(exact.select("node", "low").distinct()))
    linked = members.join(balls.select("ball", "shell"), "ball").join(by_ball, "ball").join(by_id, "id", "left")
    linked = linked.withColumn("of", F.when(F.col("shell"), F.col("id")).otherwise(F.col("ball")))
    linked = linked.join(components, F.col("of") == F.col("node"), "left")
    linked = linked.select("id", (F.col("of_ball") + F.coalesce("own", F.lit(0))).alias("n_links"), F.coalesce("component", "of").alias("component_id"))
    result = rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
