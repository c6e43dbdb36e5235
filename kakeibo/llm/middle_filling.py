"""Reorder documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kakeibo.llm.frames import FRAMES_TYPE, Frame, FrameStore
from kakeibo.llm.textbytes import batches_of_rows

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def drawn_numbers(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def reordered(store: FrameStore, text: bytes, numbers: list[int], percent: int, suffix_first: int) -> tuple:
    """``(units, form, prefix code points, middle code points, output frames)`` of one text."""
    frames = store.write([text])
    n = frames[-1]["units"] if frames else 0
    if not n or numbers[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, frames
    first, second = sorted((numbers[0] % (n + 1), numbers[1] % (n + 1)))
    (a, a_chars), (b, b_chars) = store.end_of_unit(frames, first), store.end_of_unit(frames, second)
    form = "spm" if numbers[3] % 100 < suffix_first else "psm"
    parts = [(PREFIX, 0, a), (SUFFIX, b, None)]
    if form == "spm":
        parts.reverse()

    def pieces() -> Iterator[bytes]:
        for mark, start, end in (*parts, (MIDDLE, a, b)):
            yield mark
            yield from store.read(frames, start, end)

    return n, form, a_chars, b_chars - a_chars, store.write(pieces())


def restored(store: FrameStore, output: list[Frame], form: str) -> Iterator[bytes]:
    """The original text of an output, piece by piece."""
    if form == "plain":
        yield from store.read(output)
        return
    second = store.find(output, PREFIX if form == "spm" else SUFFIX, 3)
    third = store.find(output, MIDDLE, second + 3)
    parts = [(3, second), (third + 3, None), (second + 3, third)]
    for start, end in (parts[2], parts[1], parts[0]) if form == "spm" else parts:
        yield from store.read(output, start, end)


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first: int = 80, as_text: bool = False) -> DataFrame:
    """Move a random middle part of each text to its end, marked, in ``percent`` of the documents.

    A text is cut twice between its words.  The output is prefix, suffix,
    middle ("psm") or, in ``suffix_first`` percent of the cases, suffix,
    prefix, middle ("spm"), each part after its mark.  The draws depend on the
    seed and the id only.  Texts are held as compressed frames with running
    word counts: a cut unpacks one frame, and outputs are streamed.

    Returns the id, ``n`` (words), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``: its frames, or the text
    itself with ``as_text``.  Null and empty texts, and texts that hold a
    mark, stay plain; a null id draws like an empty one.  Rows are
    independent, so repeated rows give equal results, and an empty table
    gives an empty table.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output {'string' if as_text else FRAMES_TYPE}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def reorder(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = FrameStore()

        def rows() -> Iterator[tuple[tuple, int]]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                    doc, text = doc.as_py(), text.as_py() or b""
                    *made, output = reordered(store, text, drawn_numbers(seed, doc), percent, suffix_first)
                    yield (doc, *made, b"".join(store.read(output)).decode() if as_text else output), len(text)

        return batches_of_rows(rows(), arrow)

    return docs.select(id_col, text_col).mapInArrow(reorder, schema)


def with_digests(made: DataFrame) -> DataFrame:
    """Replace the output frames by ``output_sha256`` and by ``restored_sha256``, that of the text rebuilt from them."""
    kept = [f for f in made.schema if f.name != "output"]
    schema = StructType([*kept]).add("output_sha256", "string").add("restored_sha256", "string")
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = FrameStore()

        def sha256(pieces: Iterable[bytes]) -> str:
            total = hashlib.sha256()
            for piece in pieces:
                total.update(piece)
            return total.hexdigest()

        for batch in batches:
            pairs = [(o.as_py(), f.as_py()) for o, f in zip(batch.column("output"), batch.column("form"))]
            digests = [[sha256(store.read(o)) for o, _ in pairs], [sha256(restored(store, o, f)) for o, f in pairs]]
            columns = [batch.column(f.name) for f in kept] + [pa.array(d, pa.string()) for d in digests]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return made.mapInArrow(digest, schema)
