"""Packing tokenised documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kakeibo.llm.storage import saved

#: Pieces that one task packs together; more would hardly fill sequences better.
GROUP_PIECES = 50_000
#: Parts of words whose ids a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Bytes of text whose words a worker looks up together; a longer text is taken alone or with a few short ones.
LOOKED_UP = 1_000_000

#: White space as the tokenizer sees it, where Python counts four control characters more, and the mark put between words.
_WHITE = r"\0\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BETWEEN_WORDS = re.compile(rf"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")
#: A space amid white space or at its end in the text; before any other space the tokenizer starts anew.
_INNER_SPACE = re.compile(rf" (?<=[{_WHITE}] )(?=[{_WHITE}]|\Z)")
#: White space other than a plain space that comes right before text stands alone.
_LONE = rf"(?! )[{_WHITE}](?=[^{_WHITE}])"
#: English endings such as 's, unless the apostrophe belongs to the signs or the space before it.
_ENDING = rf"(?<![^\w{_WHITE}])(?<![_ ])'(?:[stmd]|re|ve|ll)"
#: Parts that byte-level BPE never joins: letters and digits with the space before them, endings, lone white space, the rest.
_PARTS = re.compile(rf" ?[^\W_]+|{_ENDING}|{_LONE}|\0|(?:(?! ?[^\W_]|{_LONE})[^\0])+")
#: What stands for the mark between words among the ids.
_MARK = np.uint32(0xFFFFFFFF)


def _joined(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The stretches of ``row`` from each ``start`` to its ``stop``, one after another."""
    ends = np.cumsum(stop - start)
    return row[np.repeat(stop - ends, stop - start) + np.arange(ends[-1])]


class WordTokenizer:
    """Token ids of whole texts by a byte-level BPE file, remembering the ids of the parts of words.

    Such a tokenizer never joins text across a single space between two
    visible characters, nor across the parts of a word, so each different part
    is encoded once, many at a time.  Texts that hold a special token are
    encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {i: letters.pre_tokenize_str(chr(i))[0][0] for i in range(128)}
        for lead in range(0xC2, 0xE0):  # two-byte characters name all other bytes of alphabetic Latin, Greek and Cyrillic text
            for last in range(0x80, 0xC0):
                self.byte_names[lead], self.byte_names[last] = letters.pre_tokenize_str(bytes([lead, last]).decode())[0][0]
        self.byte_names[ord("\n")] = "\xff"  # the name of byte 255, which is in no text, so nothing is joined across it
        self.gap = self.tokenizer.token_to_id("\xff")
        self._forget()

    def _forget(self) -> None:
        """Remember only the mark: parts, their ids in one row, and where each part's ids start and stop in it."""
        self.parts, self.row = pa.array(["\0"], pa.large_string()), np.array([_MARK])
        self.start, self.stop = np.array([0]), np.array([1])

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where the memory holds each of the distinct ``parts``; those it lacks are encoded and added."""
        if len(self.parts) > REMEMBERED:
            self._forget()
        places = pc.fill_null(pc.index_in(parts, self.parts), -1).to_numpy().copy()
        lacking = np.flatnonzero(places < 0)
        names = parts.take(pa.array(lacking)).to_numpy(zero_copy_only=False)
        # Letters alone are one unit for the model.
        plain = np.array([n.lstrip(" ").isalpha() and (n.isascii() or max(n) < "\u0800") for n in names], bool)
        letters, others, step = names[plain].tolist(), names[~plain].tolist(), 1 if self.gap is None else 100
        rows, start, stop, end = [self.row], [self.start], [self.stop], len(self.row)
        for at in range(0, len(letters), step):
            named = "\n".join(letters[at : at + step]).encode().decode("latin-1").translate(self.byte_names)
            rows.append(np.array([t.id for t in self.tokenizer.model.tokenize(named)], np.uint32))
            gaps = end + np.flatnonzero(rows[-1] == self.gap)
            start += [[end], gaps + 1]
            end += len(rows[-1])
            stop += [gaps, [end]]
        for part in others:
            rows.append(np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, np.uint32))
            start.append([end])
            end += len(rows[-1])
            stop.append([end])
        lacking = np.concatenate([lacking[plain], lacking[~plain]])
        places[lacking] = len(self.parts) + np.arange(len(lacking))
        self.parts = pa.concat_arrays([self.parts, parts.take(pa.array(lacking))])
        self.row, self.start, self.stop = np.concatenate(rows), np.concatenate(start), np.concatenate(stop)
        return places

    def ids_of_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; words that the texts share are looked up once."""
        whole = {i for i, text in enumerate(texts) if self.special.search(text) or "\0" in text}
        split = pc.split_pattern(pa.array([
            "" if i in whole else _BETWEEN_WORDS.sub("\0 ", text) if _INNER_SPACE.search(text) else text.replace(" ", "\0 ")
            for i, text in enumerate(texts)
        ], pa.large_string()), "\0")
        words = split.flatten().dictionary_encode()
        parts = _PARTS.findall("\0".join(words.dictionary.to_numpy(zero_copy_only=False)) + "\0")
        parts = pa.array(parts, pa.large_string()).dictionary_encode()
        places = self._places(parts.dictionary)[parts.indices.to_numpy()]
        known = _joined(self.row, self.start[places], self.stop[places])
        stop = np.flatnonzero(known == _MARK)
        start = np.concatenate([[0], stop[:-1] + 1])
        used, first = words.indices.to_numpy(), split.offsets.to_numpy()
        for i, text in enumerate(texts):
            if i in whole:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                own = used[first[i] : first[i + 1]]
                yield _joined(known, start[own], stop[own])

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return next(self.ids_of_all([text]))


def tokenise(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048,
    end_id: int = 0, with_ids: bool = False,
) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``limit``.

    Only documents over the limit are cut; all their pieces are full but the
    first, which takes what is left over.  Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers) and, with ``with_ids``, the ``ids`` themselves.  Null and empty
    texts are one piece that holds ``end_id`` alone.  ``tokenizer_path`` must
    exist on every worker.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer_path)
        for batch in batches:
            read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            ends = sorted({*(np.flatnonzero(np.diff(read // LOOKED_UP)) + 1).tolist(), len(batch)} - {0})
            for at, end in zip([0, *ends], ends):
                part, rows = batch.slice(at, end - at), []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0), words.ids_of_all(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % limit or limit, len(ids), limit), len(ids)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[a:b]
                        rows.append((doc.as_py(), piece, a, b - a, zlib.crc32(own.tobytes()), *([own.tolist()] if with_ids else [])))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
                types = [part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(id_col, text_col).mapInArrow(pieces, schema + ", ids array<bigint>" * with_ids)


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length by best-fit decreasing.

    The leaves of a segment tree are the possible remaining capacities; each
    inner node counts the open bins below it.  A length goes to the open bin
    with the least capacity that still holds it, found by one walk up and one
    down the tree, or else to a new bin.
    """
    leaves = 1 << int(limit).bit_length()
    count = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(limit + 1)]
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def add(capacity: int, change: int) -> None:
        node = leaves + capacity
        while node:
            count[node] += change
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = leaves + length
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        if node:
            capacity = node - leaves
            own = open_bins[capacity].pop()
            add(capacity, -1)
        else:
            capacity, own, used = limit, used, used + 1
        bins[i], offsets[i] = own, limit - capacity
        if capacity > length:
            open_bins[capacity - length].append(own)
            add(capacity - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, limit: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (any table with ``length`` from 1 to ``limit``).

    Full pieces are sequences by themselves.  The others are dealt at random
    into groups of about ``group_pieces``, each packed by best-fit decreasing
    in one task; the group's number leads the sequence ids.  An empty table
    gives an empty table.
    """
    count = pieces.where(F.col("length") < limit).count()
    groups = max(1, round(count / group_pieces))
    schema = pieces.drop("sequence_id", "offset").schema
    keys = ", ".join(f"`{c}`" for c in schema.names)
    pieces = pieces.select(*schema.names, F.expr(f"pmod(xxhash64({keys}), {groups})").alias("sequence_id"))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(group["length"].to_numpy(), limit)
        return group.assign(sequence_id=group["sequence_id"] + groups * (bins + 1), offset=offsets)

    out = StructType([*schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    rest = pieces.where(F.col("length") < limit).groupBy("sequence_id").applyInPandas(packed, out)
    full = pieces.where(F.col("length") == limit)
    return rest.union(full.select(*schema.names, -1 - F.monotonically_increasing_id(), F.lit(0).cast("bigint")))


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = 2048, **options: object) -> DataFrame:
    """Tokenise ``docs`` and pack the pieces into as few sequences of ``limit`` tokens as best fit finds."""
    return pack(saved(tokenise(docs, tokenizer_path, limit=limit, **options), "pieces"), limit)
