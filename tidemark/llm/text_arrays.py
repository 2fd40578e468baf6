"""Whole texts of an Arrow batch as numpy arrays of word hashes.

Words are found on the UTF-8 bytes of many texts at once, so a batch costs a
few array passes instead of a Python step per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One random 64-bit value per byte value, the same in every process.
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Every byte but white space (space, tab to carriage return) belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Digits, letters a to z and every character beyond ASCII belong to a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = True
ALPHANUMERIC[97:123] = True
ALPHANUMERIC[128:] = True


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# Powers of the factor and its inverse for the places of one block; longer runs are hashed block by block.
_BLOCK = 1 << 17
_UP, _DOWN = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(_BLOCK, f)])) for f in (_FACTOR, _INVERSE))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each range of bytes, the sum of its values, each times the factor to the power of its place in the range."""
    blocks = len(values) // _BLOCK + 1
    up, down = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(blocks, x[_BLOCK])])) for x in (_UP, _DOWN))
    before, sums = np.zeros(1, np.uint64), [np.zeros(len(places), np.uint64) for places in (starts, ends)]
    for k in range(blocks):
        part = values[k * _BLOCK:(k + 1) * _BLOCK]
        running = np.cumsum(np.concatenate([before, _BYTE_VALUES[part] * _UP[:len(part)] * up[k]]))
        for places, found in zip((starts, ends), sums):  # both ascend
            i, j = np.searchsorted(places, [k * _BLOCK, (k + 1) * _BLOCK])
            found[i:j] = running[places[i:j] - k * _BLOCK]
        before = running[-1:]
    return (sums[1] - sums[0]) * _DOWN[starts % _BLOCK] * down[starts // _BLOCK]


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, giving freed memory back to the system after each batch: Python workers stay between tasks and operators."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        for batch in run(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
            if trim:
                trim(0)

    return task


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text would begin, and the last one end, in the UTF-8 bytes of all; a null text is empty."""
    return np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes; a longer text is a run of its own."""
    n, i = len(offsets) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield slice(i, j)
        i = j


def words(texts: pa.Array, in_word: np.ndarray, size: int = 1 << 19) -> Iterator[Words]:
    """The hashed words of each text, in runs of texts of about ``size`` bytes.

    A to Z are lower-cased; ``in_word`` says which bytes belong to words. A word
    never crosses texts. ``starts`` and ``ends`` are byte positions in the run.
    """
    data, offsets = text_buffers(texts)
    for rows in slices(offsets, size):
        at = offsets[rows.start:rows.stop + 1] - offsets[rows.start]
        low = LOWER_ASCII[data[offsets[rows.start]:offsets[rows.stop]]]
        inside = in_word[low]
        breaks = at[1:-1]
        breaks = breaks[breaks < len(low)]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[breaks] = inside[breaks]
        stops = np.zeros(len(low) + 1, dtype=bool)
        stops[1:] = inside
        stops[1:-1] &= ~inside[1:]
        cut = breaks[breaks > 0]
        stops[cut] = inside[cut - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        hashes = mix(_range_hashes(low, starts, ends) + (ends - starts).astype(np.uint64))
        yield Words(rows, hashes, np.searchsorted(starts, at), starts, ends)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * _FACTOR + hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def word_shingles(w: Words, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``n`` words.

    A text of fewer words is one shingle of all its words; one without words has none.
    """
    every = runs(w.hashes, n)
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= n:
            yield np.unique(every[a:b - n + 1])
        elif b > a:
            yield runs(w.hashes[a:b], b - a)
        else:
            yield np.zeros(0, np.uint64)
