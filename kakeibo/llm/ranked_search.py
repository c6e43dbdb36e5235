"""Ranked lexical search: exact integer relevance of every document to every item, by dense matrix products."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kakeibo.llm.storage import saved
from kakeibo.llm.textbytes import ascii_folded_words, batches_of_rows

#: Items, terms and documents of a tile.  A weight is below 2**16 and an impact at most 10**6, so a
#: sum over this many terms stays far below 2**53 and is exact in float64.
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 256, 2048, 1024
#: Item terms, repeats between items included, that one pass over the documents looks for and that every task holds.
PASS_TERMS = 1_000_000
#: Hash buckets by which items are dealt to passes.
ITEM_BUCKETS = 4096

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_id``, ``terms`` (distinct) and the item's hash ``bucket``."""
    terms = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(TERM), F.lit(0))
    listed = items.select(F.col(id_col).alias("item_id"), F.explode(F.array_distinct(terms)).alias("term"))
    return listed.groupBy("item_id").agg(F.collect_set("term").alias("terms")).withColumn(
        "bucket", F.pmod(F.xxhash64("item_id"), F.lit(ITEM_BUCKETS)))


def _passes(terms: DataFrame) -> list[tuple[int, int]]:
    """Bucket ranges ``[first, end)`` with ``PASS_TERMS`` terms each at most (a single bucket may exceed it)."""
    sizes = terms.groupBy("bucket").agg(F.sum(F.size("terms")).alias("n")).orderBy("bucket").collect()
    ranges, start, total = [], 0, 0
    for bucket, n in sizes:
        if total and total + n > PASS_TERMS:
            ranges.append((start, bucket))
            start, total = bucket, 0
        total += n
    return [*ranges, (start, ITEM_BUCKETS)] if sizes else []


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its id, number of terms ``n``, and the vocabulary's terms in it with their counts."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n bigint, terms array<int>, counts array<int>"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[tuple, int]]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                    words = ascii_folded_words(text.as_py() or b"")
                    if words:
                        found = [(vocabulary[w], c) for w, c in Counter(words).items() if w in vocabulary]
                        yield (doc.as_py(), len(words), [t for t, _ in found], [c for _, c in found]), 16 * len(found)

        return batches_of_rows(rows(), arrow)

    return docs.select(id_col, text_col).mapInArrow(count, schema)


def _document_counts(postings: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary stands; every task sums up its own documents first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    found = postings.select("terms").mapInArrow(count, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs"))
    counts = np.zeros(terms, np.int64)
    for term, docs in found.collect():  # at most one row for each term of the pass
        counts[term] = docs
    return counts


class TiledItems:
    """The weights of a pass's items, cut into tiles of items and of the terms that those use."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray) -> None:
        self.count = len(items)
        self._terms = len(weights)
        self._tiles = []
        for first in range(0, len(items), TILE_ITEMS):
            own = items[first : first + TILE_ITEMS]
            rows, terms = np.repeat(np.arange(len(own)), [len(t) for t in own]), np.concatenate(own)
            used, columns = np.unique(terms, return_inverse=True)
            self._tiles.append((first, len(own), used, rows, columns, weights[terms]))

    def scores(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int) -> Iterator[tuple[int, np.ndarray]]:
        """``(first item, items × documents)``: the summed weight × impact of postings sorted in any way."""
        place = np.empty(self._terms, np.int64)
        for first, n_items, used, rows, columns, weights in self._tiles:
            place.fill(-1)
            place[used] = np.arange(len(used))
            at = place[terms]
            total = np.zeros((n_items, n_docs), np.int64)
            for start in range(0, len(used), TILE_TERMS):
                width = min(TILE_TERMS, len(used) - start)
                own, items = (at >= start) & (at < start + width), (columns >= start) & (columns < start + width)
                left, right = np.zeros((n_items, width)), np.zeros((width, n_docs))
                left[rows[items], columns[items] - start] = weights[items]
                right[at[own] - start, docs[own]] = impacts[own]
                total += (left @ right).astype(np.int64)
            yield first, total


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest positive scores, equal ones by ascending id."""
    held = np.flatnonzero(scores > 0)
    if len(held) > k:  # all that reach the k-th score, ties included, go into the exact order
        held = held[scores[held] >= np.partition(scores[held], -k)[-k]]
    return held[np.lexsort((ids[held], -scores[held]))[:k]]


def _top_documents(postings: DataFrame, items: TiledItems, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each item."""
    schema = "item int, doc_id bigint, score bigint"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items.count
        for batch in batches:
            for at in range(0, len(batch), TILE_DOCS):
                ids, n, terms, counts = batch.slice(at, TILE_DOCS).columns
                sizes = np.diff(terms.offsets.to_numpy())
                docs, tf = np.repeat(np.arange(len(ids)), sizes), counts.flatten().to_numpy().astype(np.int64)
                length = np.array([10 + 90 * size * n_docs // n_terms for size in n.to_pylist()], np.int64)
                impacts = 1_000_000_000 * tf // (1000 * tf + 8 * length[docs])
                ids = ids.to_numpy()
                for first, scores in items.scores(docs, terms.flatten().to_numpy(), impacts, len(ids)):
                    for item, row in enumerate(scores, first):
                        held_ids, held = best[item]
                        if (new := np.flatnonzero(row > (held[-1] - 1 if len(held) == k else 0))).size:
                            held_ids, held = np.concatenate((held_ids, ids[new])), np.concatenate((held, row[new]))
                            order = _best(held, held_ids, k)
                            best[item] = held_ids[order], held[order]
        found = [(i, d, s) for i, (ids, scores) in enumerate(best) for d, s in zip(ids.tolist(), scores.tolist())]
        return batches_of_rows(((row, 24) for row in found), arrow)

    return postings.mapInArrow(search, schema)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, *, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that fit each item best, by the terms they share.

    A term weighs more the fewer documents hold it, and counts for less the
    longer the document is; all scores are whole numbers, so results do not
    depend on how the documents are dealt to tasks.  Items are looked up in
    passes of a bounded number of terms.  In a pass each task holds the items'
    weights, multiplies tiles of them by tiles of its documents' term impacts
    and keeps its ``k`` best per item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only for
    scores above 0; equal scores rank by ascending document id.  Rows of one
    item id count as one item; repeated documents rank one after another.
    Null and empty texts have no terms, so such documents fit nothing and such
    items get no rows.  Document ids are whole numbers; documents without one
    are left out.  Empty tables give no rows.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    item_terms = saved(_item_terms(items, item_col, item_text_col), "item-terms")
    found = []
    for first, end in _passes(item_terms):
        listed = item_terms.where((F.col("bucket") >= first) & (F.col("bucket") < end)).select("item_id", "terms").collect()
        names = sorted({t for _, terms in listed for t in terms})
        number = {name: i for i, name in enumerate(names)}
        postings = saved(_postings(docs, id_col, text_col, {name.encode(): i for name, i in number.items()}), "postings")
        n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                            for df in _document_counts(postings, len(names)).tolist()], float)
        tiles = TiledItems([np.array([number[t] for t in terms]) for _, terms in listed], weights)
        top = _top_documents(postings, tiles, n_docs, n_terms, k)
        ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(listed)],
                                                StructType.fromDDL("item int").add(item_terms.schema["item_id"]))
        found.append(top.join(F.broadcast(ids), "item").drop("item"))
    if not found:
        found = [item_terms.limit(0).select("item_id", F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, [f.select("item_id", "doc_id", "score") for f in found]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
