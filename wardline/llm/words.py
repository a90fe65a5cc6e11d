"""Word hashes of whole texts, computed with numpy on Arrow text buffers.

A word is a run of bytes that the chosen byte table does not map to a blank. Its hash is a polynomial over
the mapped bytes, taken from one running sum per slice of text, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = 32
SLICE_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_table(separators: bytes = b"") -> np.ndarray:
    """Maps A-Z to a-z, and white space and the given separators to a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(b" \t\n\r\x0b\x0c" + separators)] = BLANK
    return table


WORDS = byte_table()
PLAIN_WORDS = byte_table(bytes(c for c in range(33, 127) if not chr(c).isalnum()))


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.dtype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = np.frombuffer(offsets, kind, count=len(texts) + 1, offset=kind.itemsize * texts.offset).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes; a longer row has a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + 2 * SLICE_BYTES, "right")))
        s, e = starts[first:last] - origin, ends[first:last] - origin
        up, down = _Powers.upto(int(e[-1]) + 1)
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum(data[origin:origin + e[-1]] * up[:e[-1]], out=sums[1:])
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mixed(out)


def word_hashes(texts: pa.Array, table: np.ndarray = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of rows: the first row, the hashes of all words, and where each row's words end."""
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets):
        part = table[data[offsets[first]:offsets[last]]]
        edges = offsets[first:last + 1] - offsets[first]
        inside = part != BLANK
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        at = edges[:-1][edges[:-1] < len(part)]
        begins[at] = inside[at]
        at = edges[1:][edges[1:] > 0] - 1
        stops[at] = inside[at]
        starts = np.flatnonzero(begins)
        yield first, _hashes(part, starts, np.flatnonzero(stops) + 1), np.searchsorted(starts, edges[1:])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; a shorter text is one shingle, an empty one has none."""
    width = min(width, len(words))
    if not width:
        return words
    out = words[:len(words) - width + 1].copy()
    for i in range(1, width):
        out = mixed(out) + words[i:len(words) - width + 1 + i]
    return mixed(out)
