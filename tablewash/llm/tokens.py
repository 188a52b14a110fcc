"""Words of whole Arrow text columns as numpy arrays, without Python strings.

A word is a run of bytes that a class table accepts. All separators are
ASCII, so splitting UTF-8 bytes gives the same words as splitting characters.
Texts are worked through in chunks of about ``CHUNK_BYTES``; a longer text is
a chunk of its own, so nothing is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Everything but space, tab, newline, vertical tab, form feed and return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * _STEP)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, kept for the next chunk unless very many."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 2 * CHUNK_BYTES), base)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= 2 * CHUNK_BYTES:
            _POWERS[int(base)] = known
    return known[:count]


class Chunk(NamedTuple):
    """Some whole texts: their bytes, and where each text and word lies in them."""

    first: int             # row of the chunk's first text in the batch
    data: np.ndarray       # bytes, A-Z in lower case if asked for
    offsets: np.ndarray    # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray      # first byte of each word
    end: np.ndarray        # byte after each word
    text: np.ndarray       # index of the text that each word is in

    def words_per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.offsets) - 1)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans at once.

    A polynomial over the 64-bit ring: one running sum serves every span.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_STEP, len(data)), out=total[1:])
    undo = _powers(_UNSTEP, len(data) + 1)
    return mix((total[end] - total[start]) * undo[start] + (end - start).astype(np.uint64))


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about CHUNK_BYTES."""
    if not len(texts):
        return
    data, at = buffers(texts)
    row = 0
    while row < len(at) - 1:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(at) - 1)
        yield row, data[at[row]:at[stop]], at[row:stop + 1] - at[row]
        row = stop


def word_chunks(texts: pa.Array, accepted: np.ndarray = NOT_SPACE, lower: bool = True) -> Iterator[Chunk]:
    """Split every text of a column into words, some texts at a time."""
    for row, data, offsets in byte_chunks(texts):
        if lower:
            data = _LOWER[data]
        inside = accepted[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        text = np.searchsorted(offsets, start, "right") - 1
        yield Chunk(row, data, offsets, start, end, text)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ words[k:k + n]) * _STEP
        out ^= out >> np.uint64(29)
    return mix(out)
