"""Near duplicates by an exact Jaccard join on word n-grams, with rare-first prefix filtering.

Documents become sets of hashed n-grams.  An inverted index over range
partitions of the hashes tells each document which of its n-grams occur in
other documents, and how often.  A document whose n-grams are mostly its own
can have no partner and leaves at once; the others are joined on the rarest
shared n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.llm.components import connected_components
from kakeibo.llm.storage import saved, shuffle_partitions
from kakeibo.llm.textbytes import text_blocks

#: N-grams that a task holds before it passes them on.
CHUNK_NGRAMS = 3_000_000
#: Bits of an n-gram's hash; two of a pair's thousands of n-grams meet by chance once in some 10^8 pairs.
HASH_BITS = 48
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted set of hashed word n-grams of each text in ``data[offsets[i]:offsets[i + 1]]``.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text
    with fewer than ``words`` words has its whole sequence as its one n-gram;
    one without words has the empty set.
    """
    visible = ~_IS_SPACE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = visible[firsts]
    start = np.flatnonzero(begins)
    # A word's hash is the sum of value(byte) * odd^place, modulo 2^64.
    ends = np.searchsorted(start, offsets)
    value = np.where(visible, _BYTE_VALUES[data], 0)
    length = np.add.reduceat(visible, start, dtype=np.int64) if len(start) else np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data)))) if len(start) else np.zeros(0, int)
    lead = len(data) - len(place)
    power = _powers(_ODD, int(place.max()) + 1 if len(place) else 1)
    word = np.add.reduceat(value[lead:] * power[place], start - lead) if len(start) else np.zeros(0, np.uint64)
    word = _mixed(word + length.astype(np.uint64) * _ODD)
    grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        grams = grams * _ODD + word[i : i + len(grams)]
    grams = _mixed(grams) >> np.uint64(64 - HASH_BITS)
    sets = []
    for a, b in zip(ends, ends[1:]):
        if b - a >= words:
            own = np.sort(grams[a : b - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                whole = whole * _ODD + word[i]
            sets.append(_mixed(whole) >> np.uint64(64 - HASH_BITS))
    return sets


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as planes of their first, second, ... bytes; planes of zeros cost nothing once compressed."""
    return np.ascontiguousarray(numbers.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


_BLOB = "part int, chunk bigint, kind int, tokens binary, owners binary, counts binary"
_BLOB_TYPES = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("kind", pa.int32()), *((n, pa.binary()) for n in ("tokens", "owners", "counts"))])


def _blob(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOB_TYPES)], schema=_BLOB_TYPES)


def _index_chunks(words: int, parts: int):
    """Cut a task's documents into chunks; for each, its table of documents and, per hash range, its n-grams."""

    def flush(chunk: int, ids: list, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(s) for s in sets], np.int64)
        marks = np.array([int(np.bitwise_xor.reduce(_mixed(s))) if len(s) else 0 for s in sets], np.uint64)
        _, first, same = np.unique(np.stack([marks, sizes.astype(np.uint64)]), axis=1, return_index=True, return_inverse=True)
        model = first[same.ravel()]  # equal sets of a chunk go on as one
        yield _blob([(chunk % parts, chunk, 0, _planes(np.array(ids, np.int64).view(np.uint64)), _planes(model), _planes(sizes))])
        alone = np.flatnonzero(model == np.arange(len(sets)))
        tokens = np.concatenate([sets[i] for i in alone] or [np.zeros(0, np.uint64)])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], np.repeat(alone, sizes[alone])[order]
        edges = np.array([(p << HASH_BITS) // parts for p in range(parts + 1)], np.uint64)
        cuts = np.searchsorted(tokens, edges)
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                yield _blob([(p, chunk, 1, _planes(np.diff(tokens[a:b], prepend=np.uint64(0))), _planes(owners[a:b]), b"")])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held = TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        sets: list[np.ndarray] = []
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column(1)):
                found = ngram_sets(data, offsets, words)
                ids.extend(own[first:end].tolist())
                sets.extend(found)
                held += sum(map(len, found)) + len(found)
                if held >= CHUNK_NGRAMS:
                    yield from flush((task << 24) + number, ids, sets)
                    number, held, ids, sets = number + 1, 0, [], []
        if ids:
            yield from flush((task << 24) + number, ids, sets)

    return chunks


def _shared(table: pa.Table) -> pa.Table:
    """Of one hash range, keep the n-grams that several documents have, with their number of documents."""
    rows = [(r["part"], r["chunk"], 0, r["tokens"], r["owners"], r["counts"]) for r in table.filter(pa.compute.equal(table["kind"], 0)).to_pylist()]
    found = table.filter(pa.compute.equal(table["kind"], 1))
    if len(found):
        tokens = [np.cumsum(_numbers(t.as_py()), dtype=np.uint64) for t in found["tokens"]]
        owners = [_numbers(o.as_py()) for o in found["owners"]]
        source = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        tokens, owners = np.concatenate(tokens), np.concatenate(owners)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        head = np.append(True, tokens[1:] != tokens[:-1])
        group = np.cumsum(head) - 1
        count = np.bincount(group)[group]
        common = count > 1
        tokens, count, order = tokens[common], count[common], order[common]
        by_source = np.argsort(source[order], kind="stable")
        tokens, count, order = tokens[by_source], count[by_source], order[by_source]
        cuts = np.searchsorted(source[order], np.arange(len(found) + 1))
        part = found["part"][0].as_py()
        for chunk, a, b in zip(found["chunk"].to_pylist(), cuts, cuts[1:]):
            if b > a:
                rows.append((part, chunk, 1, _planes(np.diff(tokens[a:b], prepend=np.uint64(0))), _planes(owners[order[a:b]]), _planes(count[a:b])))
    return pa.Table.from_batches([_blob(rows)] if rows else [], _BLOB_TYPES)


_PROFILE = "doc bigint, size bigint, model bigint, prefix int, tokens array<bigint>"
_PROFILE_TYPES = pa.schema([("doc", pa.int64()), ("size", pa.int64()), ("model", pa.int64()), ("prefix", pa.int32()), ("tokens", pa.list_(pa.int64()))])


def _profiles(percent: int):
    """Of one chunk, each document's shared n-grams, rarest first, if enough are shared for any partner."""

    def profiles(table: pa.Table) -> pa.Table:
        docs = table.filter(pa.compute.equal(table["kind"], 0)).to_pylist()[0]
        ids, model, size = _numbers(docs["tokens"]).view(np.int64), _numbers(docs["owners"]).astype(np.int64), _numbers(docs["counts"]).astype(np.int64)
        found = table.filter(pa.compute.equal(table["kind"], 1))
        join = lambda parts: np.concatenate(parts or [np.zeros(0, np.uint64)])
        tokens = join([np.cumsum(_numbers(t.as_py()), dtype=np.uint64) for t in found["tokens"]])
        owners = join([_numbers(t.as_py()) for t in found["owners"]]).astype(np.int64)
        counts = join([_numbers(t.as_py()) for t in found["counts"]])
        shared = np.bincount(owners, minlength=len(ids))
        needed = -(-percent * size // 100)
        stays = (shared >= needed) & (size > 0) & (model == np.arange(len(ids)))
        keep = stays[owners]
        tokens, owners, counts = tokens[keep], owners[keep], counts[keep]
        order = np.lexsort((tokens, counts, owners))
        ends = np.cumsum(np.where(stays, shared, 0))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens[order].astype(np.int64)))
        lists = pa.compute.if_else(pa.array(stays), lists, pa.scalar(None, lists.type))
        prefix = np.where(stays, shared - needed + 1, 0)
        return pa.table([pa.array(ids), pa.array(size), pa.array(ids[model]), pa.array(prefix, pa.int32()), lists], schema=_PROFILE_TYPES)

    return profiles


def _overlap_needed(size_a: Column, size_b: Column, percent: int) -> Column:
    """The least intersection that gives two sets of these sizes ``percent`` % of their union."""
    return F.ceil(percent * (size_a + size_b) / (100 + percent))


def _verified(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough; each pair's sets meet once."""
    side = lambda x: profiles.select(F.col("doc").alias(x), F.col("size").alias(f"size_{x}"), F.col("tokens").alias(f"tokens_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(common * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _hub_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """For each document the hub that most of its rare n-grams point to, in another component.

    An n-gram's hub is the document with the smallest share of n-grams of its
    own: among edited copies that is their original, to which all are closest.
    """
    hubs = placed.groupBy("token").agg(F.min(F.struct(F.expr("own / size").alias("share"), "doc", "size", "component")).alias("hub"))
    near = placed.join(hubs, "token").where(
        (F.col("hub.component") != F.col("component")) & (100 * F.col("hub.size") >= percent * F.col("size"))
        & (100 * F.col("size") >= percent * F.col("hub.size"))
    )
    votes = near.groupBy("doc", F.col("hub.doc").alias("hub")).count()
    best = votes.groupBy("doc").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    return best.select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()


def _between_components(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """The prefix entries with their documents' components, of those n-grams that still meet several components."""
    placed = prefixes.join(components, prefixes["doc"] == components["node"], "left").drop("node")
    placed = placed.withColumn("component", F.coalesce("component", "doc"))
    ends = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(ends.where("low < high").select("token"), "token", "left_semi")


def _remaining_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs from different components with a common prefix n-gram whose sizes and places allow enough overlap."""
    a, b = placed.alias("a"), placed.alias("b")
    size_a, size_b = F.col("a.size"), F.col("b.size")
    rest = F.least(size_a - F.col("a.place"), size_b - F.col("b.place"))
    fits = (percent * size_a <= 100 * size_b) & (percent * size_b <= 100 * size_a)
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.component") < F.col("b.component")) & fits
                   & (rest >= _overlap_needed(size_a, size_b, percent)))
    return pairs.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()


def similar_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents whose word n-gram sets overlap by at least ``percent`` % of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (the size
    of its set) and ``component_id`` (the smallest id reachable over links,
    its own included).  Ids must be integers.

    Linked documents share one of their rarest n-grams at least, so only
    documents with a common n-gram in that prefix meet, and only if their
    sizes and the n-gram's places allow enough overlap.  Large groups of near
    copies are first joined along chains of neighbours; after that only pairs
    from different components are compared, so no link between texts is lost
    and no group is written out as pairs.

    Null and empty texts have the empty set and link with nothing.  Rows that
    repeat an id are one node with several texts.  Rows with a null id get a
    null component and link with nothing.  An empty table gives an empty table.
    """
    parts = 2 * shuffle_partitions(docs)
    plain = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    blobs = plain.where("doc is not null").mapInArrow(_index_chunks(words, parts), _BLOB)
    shared = blobs.groupBy("part").applyInArrow(_shared, _BLOB)
    profiles = saved(shared.groupBy("chunk").applyInArrow(_profiles(percent), _PROFILE), "ngram-profiles")

    links = profiles.where("doc <> model and size > 0").select(F.col("doc").alias("a"), F.col("model").alias("b"))
    partners = profiles.where("tokens is not null")
    rare = partners.select("doc", "size", (F.col("size") - F.size("tokens")).alias("own"), F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias("place", "token"))
    rare = saved(rare.select("doc", "size", "own", "token", (F.col("own") + F.col("place")).alias("place")), "ngram-prefixes")

    near = _hub_pairs(rare.withColumn("component", F.col("doc")), percent)
    links = saved(links.union(_verified(near, partners, percent)), "links")
    pairs = _remaining_pairs(_between_components(rare, connected_components(links)), percent)
    components = connected_components(links.union(_verified(pairs, partners, percent)))

    sizes = profiles.select("doc", "size").union(plain.where("doc is null").select("doc", F.lit(None).cast("bigint")))
    return sizes.join(components, sizes["doc"] == components["node"], "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
