"""Comparison of many pairs of short texts at once.

A :class:`TextPairs` holds texts as one matrix of character numbers.
Each step of its methods handles one character of thousands of pairs, so a pair costs
a few microseconds instead of the fifty to 150 that ``SequenceMatcher`` takes.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: From this length on, ``SequenceMatcher`` lets frequent characters start no block; such texts are not compared here.
LONG = 200
_CLASSES = 255


def _points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _longest_blocks(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each column of both matrices: size of the longest common block, and its start in ``a`` and ``b``, the earliest in ``a``, then in ``b``."""
    # High byte: length of the block that ends here. The low byte of ``best`` is larger for an earlier end in b.
    runs, longer = np.zeros((2, len(b) + 1, a.shape[1]), np.uint16)
    early = (255 - np.arange(len(b), dtype=np.uint16))[:, None]
    best, end = np.zeros(a.shape[1], np.uint16), np.zeros(a.shape[1], np.int64)
    same = np.empty_like(b)
    for i, letters in enumerate(a):
        np.bitwise_xor(b, letters, out=same)
        np.minimum(same, 1, out=same)
        same -= 1  # all bits where the characters are equal, else none
        np.add(runs[:-1], 256, out=longer[1:])
        longer[1:] &= same
        runs, longer = longer, runs
        np.add(runs[1:], early, out=same)
        top = same.max(axis=0)
        better = top >> 8 > best >> 8
        best[better], end[better] = top[better], i
    size = (best >> 8).astype(np.int64)
    return size, end - size + 1, 255 - (best & 255).astype(np.int64) - size + 1


class TextPairs:
    """Texts shorter than :data:`LONG`; pairs of them are given by their places ``i`` and ``j`` in the list."""

    def __init__(self, texts: list[str]) -> None:
        points = _points(texts)
        known = np.zeros(points.max(initial=0) + 1, bool)
        known[points] = True
        self.letters = int(known.sum())
        self.lengths = np.array([len(t) for t in texts], np.int64)
        # A column for each text: its characters as numbers from 1, then zeros.
        rows = np.zeros((len(texts), self.lengths.max(initial=0)), np.uint16)
        rows[np.arange(rows.shape[1]) < self.lengths[:, None]] = np.cumsum(known)[points]
        self.texts = np.ascontiguousarray(rows.T)

    @cached_property
    def _classes(self) -> np.ndarray:
        """The texts with at most ``_CLASSES`` different numbers, so that tables of them stay small in any script."""
        return self.texts if self.letters <= _CLASSES else np.where(self.texts > 0, (self.texts - 1) % _CLASSES + 1, 0).astype(np.uint16)

    @cached_property
    def _places(self) -> np.ndarray:
        """For each text and class of characters, the bits of its places, in words of 64."""
        texts = np.arange(len(self.lengths))
        places = np.zeros((len(self.texts) // 64 + 1, len(texts), min(self.letters, _CLASSES) + 1), np.uint64)
        for k, letters in enumerate(self._classes):
            places[k // 64, texts, letters] |= np.uint64(1 << k % 64)
        places[:, :, 0] = 0
        return places.reshape(len(places), -1)

    def common_subsequences(self, i: np.ndarray, j: np.ndarray, step: int = 8192) -> np.ndarray:
        """Length of the longest common subsequence of each pair; where there are more than ``_CLASSES`` characters, some count as equal."""
        found = np.zeros(len(i), np.int64)
        for s in range(0, len(i), step):
            row, other = i[s:s + step] * (min(self.letters, _CLASSES) + 1), j[s:s + step]
            free = np.full((len(self._places), len(row)), ~np.uint64(0))
            for letters in self._classes[:self.lengths[other].max()]:
                at, carry = row + letters[other], np.uint64(0)
                for w, bits in enumerate(self._places):
                    taken = free[w] & bits[at]
                    total = free[w] + taken
                    over = total < taken
                    total += carry
                    carry = (over | (total < carry)).astype(np.uint64)
                    free[w] = total | free[w] ^ taken
            found[s:s + step] = np.bitwise_count(~free).sum(axis=0)
        return found

    def _cut(self, which: np.ndarray, start: np.ndarray, size: np.ndarray, pad: int) -> np.ndarray:
        """A column for each part of a text, filled up with ``pad``."""
        k = np.arange(size.max())[:, None]
        return np.where(k < size, self.texts[np.minimum(start + k, len(self.texts) - 1), which], np.uint16(pad))

    def matching_characters(self, i: np.ndarray, j: np.ndarray, step: int = 1024) -> np.ndarray:
        """Characters in the matching blocks of each pair, as ``SequenceMatcher(None, a, b)`` finds them."""
        found, none = np.zeros((2, len(i)), np.int64)
        spans = np.stack([np.arange(len(i)), none, self.lengths[i], none, self.lengths[j]])  # pair, from and to in a, from and to in b
        while True:
            spans = spans[:, (spans[1] < spans[2]) & (spans[3] < spans[4])]
            if not spans.size:
                return found
            spans = spans[:, np.lexsort((spans[4] - spans[3], spans[2] - spans[1]))]  # parts of like size together
            left = []
            for s in range(0, spans.shape[1], step):
                pair, from_a, to_a, from_b, to_b = spans[:, s:s + step]
                size, at_a, at_b = _longest_blocks(self._cut(i[pair], from_a, to_a - from_a, 0), self._cut(j[pair], from_b, to_b - from_b, self.letters + 1))
                np.add.at(found, pair, size)
                at_a, at_b, hit = at_a + from_a, at_b + from_b, size > 0
                left += [np.stack([pair, from_a, at_a, from_b, at_b])[:, hit], np.stack([pair, at_a + size, to_a, at_b + size, to_b])[:, hit]]
            spans = np.concatenate(left, axis=1)
