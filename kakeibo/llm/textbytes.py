"""UTF-8 bytes of Arrow text columns, in bounded blocks for numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A block holds whole texts of about this many bytes together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` over a text column; nulls are empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


#: Lower-cases ASCII letters and blanks every other ASCII character but digits.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def ascii_folded_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A to Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def batches_of_rows(rows: Iterable[tuple[tuple, int]], schema: pa.Schema, max_rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Gather ``(row, its size in bytes)`` into record batches of ``max_rows`` rows or about 16 blocks at most."""
    held: list[tuple] = []
    size = 0
    for row, length in rows:
        held.append(row)
        size += length
        if len(held) == max_rows or size > 16 * BLOCK_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
