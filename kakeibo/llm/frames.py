"""Texts stored as independent zstandard frames, which can be searched and read without unpacking the rest.

A frame is ``(units, chars, bytes, data)``: how many of each the text has up to
the frame's end, and the compressed block.  A unit is a run of other
characters with the white space before it; white space at the very end is a
unit of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import zstandard

#: Text bytes in a frame.
FRAME_BYTES = 1 << 16
#: The SQL type of a stored text.
FRAMES_TYPE = "array<struct<units: bigint, chars: bigint, bytes: bigint, data: binary>>"

_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_SOLID = re.compile(rb"[^\x20\x09-\x0D]+")

Frame = dict[str, int | bytes]


def _blocks(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The joined pieces in blocks of ``FRAME_BYTES`` at most, never cut within a character."""
    rest = b""
    for piece in pieces:
        rest = rest + piece if rest else piece
        at = 0
        while len(rest) - at > FRAME_BYTES:
            end = at + FRAME_BYTES
            while rest[end] & 0xC0 == 0x80:
                end -= 1
            yield rest[at:end]
            at = end
        rest = rest[at:]
    if rest:
        yield rest


class FrameStore:
    """Writes and reads framed texts; holds the compressor, so each task makes its own."""

    def __init__(self) -> None:
        self._pack = zstandard.ZstdCompressor(level=1).compress
        self._unpack = zstandard.ZstdDecompressor().decompress

    def write(self, pieces: Iterable[bytes]) -> list[Frame]:
        """Store the joined UTF-8 pieces; an empty text has no frames."""
        frames: list[Frame] = []
        units = chars = size = 0
        last = _SPACE[0]
        for block in _blocks(pieces):
            if last not in _SPACE and block[0] not in _SPACE:  # the last unit goes on, so it ends in a later frame
                units -= 1
                frames[-1]["units"] = units
            units += len(block.split())
            chars += len(block.decode("utf-8", "replace"))
            size += len(block)
            last = block[-1]
            frames.append({"units": units, "chars": chars, "bytes": size, "data": self._pack(block)})
        if frames and last in _SPACE:
            frames[-1]["units"] += 1
        return frames

    def end_of_unit(self, frames: list[Frame], unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``unit``-th unit (0 for the start); unpacks one frame."""
        if not unit:
            return 0, 0
        at = bisect_left(frames, unit, key=lambda f: f["units"])
        before = frames[at - 1] if at else {"units": 0, "chars": 0, "bytes": 0}
        block = self._unpack(frames[at]["data"])
        end = len(block)
        for place, run in enumerate(_SOLID.finditer(block), before["units"] + 1):
            if place == unit:
                end = run.end()
                break
        return before["bytes"] + end, before["chars"] + len(block[:end].decode("utf-8", "replace"))

    def read(self, frames: list[Frame], start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, frame by frame."""
        end = end if end is not None else frames[-1]["bytes"] if frames else 0
        at = bisect_right(frames, start, key=lambda f: f["bytes"])
        while start < end:
            block = self._unpack(frames[at]["data"])
            first = frames[at]["bytes"] - len(block)
            yield block[start - first : end - first]
            start = frames[at]["bytes"]
            at += 1

    def find(self, frames: list[Frame], mark: bytes, start: int) -> int:
        """Where ``mark`` first stands at or after byte ``start``; -1 if nowhere."""
        tail = b""
        for block in self.read(frames, start):
            window = tail + block
            if (place := window.find(mark)) >= 0:
                return start - len(tail) + place
            start += len(block)
            tail = window[1 - len(mark) :]
        return -1
