"""Byte-pair encoding by an index of pair positions, and decoding.

All new words of a batch are merged together. An index maps every mergeable
pair, by the rank of its merge, to all its positions. The lowest rank that has
positions is applied to all of them at once; only the lists of the pairs next to
a merge change.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tidemark.llm.text_arrays import returning_memory, slices, text_offsets
from tidemark.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Places whose pairs are looked up at once, so that large runs of text need little memory.
INDEXED_AT_ONCE = 1 << 18


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class PairIndexEncoder:
    """Encodes with a word-level BPE vocabulary file (lower-cased words, each with an end mark)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.added.items()]}
        added = "|".join(map(regex.escape, self.added)) or "(?!)"
        self.added_pattern = regex.compile(f"({added})")
        self.unusual = regex.compile(f"[\u0370-\U0010FFFF]|{added}")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_and_spaces = regex.compile(pattern + "| ")
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.final = np.array([vocab[c + suffix] for c in chars], np.int32)
        self.size = max(self.tokens) + 1
        left, right, merged = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"])))
        self.left, self.right, self.merged = left, right, merged
        keys = left * self.size + right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair; -1 where there is none."""
        key = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's ids begin (and the last ones end)."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        raw = [w.encode("utf-8") for w in words]
        ends = np.cumsum([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1] = self.final[data[ends - 1]]
        after = np.arange(1, len(data) + 1, dtype=np.int32)
        after[ends - 1] = -1
        before = np.arange(-1, len(data) - 1, dtype=np.int32)
        before[0] = -1
        before[ends[:-1]] = -1

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these positions."""
            at = at[after[at] >= 0]
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for part, r in zip(np.split(at, cuts), rank[np.concatenate([[0], cuts])].tolist()):
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(active, r)
                positions[r].append(part)

        for k in range(0, len(data), INDEXED_AT_ONCE):
            index(np.arange(k, min(k + INDEXED_AT_ONCE, len(data)), dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            lists = positions.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.left[rank], self.right[rank]
            at = at[(symbol[at] == a) & (after[at] >= 0)]
            at = at[symbol[after[at]] == b]
            if a == b and len(at) > 1:
                # In a run of equal symbols, pairs are taken from the left without overlap.
                at = np.sort(at)
                fresh = np.concatenate([[True], after[at[:-1]] != at[1:]])
                begun = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - begun) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            index(np.unique(np.concatenate([left[left >= 0], at])))

        left = np.flatnonzero(symbol >= 0)
        return symbol[left].astype("<u4"), np.concatenate([[0], np.searchsorted(left, ends)])

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of pieces of text between spaces, which no word crosses."""
        known: dict[str, bytes] = {}
        plain = list(pieces)
        text = " ".join(plain)
        if self.unusual.search(text):
            for piece in filter(self.unusual.search, plain):
                known[piece] = self._encode_unusual(piece)
            plain = [p for p in plain if p not in known]
            text = " ".join(plain)
        # One pass over all pieces; the spaces between them are found as words of their own.
        found = self.words_and_spaces.findall(unicodedata.normalize("NFC", text).lower())
        found.append(" ")
        number = {w: i for i, w in enumerate(dict.fromkeys(found))}
        at = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        space = number.pop(" ")
        ids, first = self.merge([w for w in number])
        sizes = np.insert(np.diff(first), space, 0)
        begin = np.insert(first[:-1], space, 0)
        stops = np.cumsum(sizes[at])
        take = np.arange(stops[-1]) + np.repeat(begin[at] - stops + sizes[at], sizes[at])
        out = ids[take].tobytes()
        cuts = (4 * stops[at == space]).tolist()
        known.update(zip(plain, [out[i:j] for i, j in zip([0, *cuts], cuts)]))
        return known

    def _encode_unusual(self, piece: str) -> bytes:
        """A piece with added tokens, or with characters whose classes differ between
        Unicode versions: there the vocabulary's library finds the words."""
        out = []
        for part in self.added_pattern.split(piece):
            if part in self.added:
                out.append(self.added[part].to_bytes(4, "little"))
            else:
                words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)) if part else []
                out.append(self.merge([w for w, _ in words])[0].tobytes())
        return b"".join(out)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each whole text, as little-endian unsigned 32-bit integers."""
        # Texts are split twice, so that only different pieces are held at once.
        different: set[str] = set()
        for text in texts:
            different.update(text.split(" "))
        known = self._encode_pieces(different).__getitem__
        for text in texts:
            yield b"".join(map(known, text.split(" ")))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces as the vocabulary has no decoder; unknown ids are left out."""
        known = self.tokens
        numbers = np.frombuffer(ids, "<u4").tolist()
        try:
            return " ".join([known[i] for i in numbers])
        except KeyError:
            return " ".join([known[i] for i in numbers if i in known])


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    """One encoder for each Python process."""
    return PairIndexEncoder(path)


def vocabulary_path(path: str | None, name: str) -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _runs_of_texts(batch: pa.RecordBatch, size: int = 1 << 23) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for rows in slices(text_offsets(batch.column("text")), size):
        part = batch.slice(rows.start, rows.stop - rows.start)
        yield part, part.column("text").fill_null("").to_pylist()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of every whole text; a null text has no ids. One row per row."""
    path = vocabulary_path(path, VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _runs_of_texts(batch):
                ids = [np.frombuffer(b, "<i4") for b in encoder(path).encode(texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(returning_memory(run), "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; null ids give an empty text."""
    path = vocabulary_path(path, VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(path).decode(np.array(i or [], "<u4").tobytes()) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(returning_memory(run), "doc_id long, text string")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every whole text and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (UTF-8). A null text counts as empty. One row per row.
    """
    path = vocabulary_path(path, VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            for part, texts in _runs_of_texts(batch):
                counts, of_ids, of_text = [], [], []
                for ids in bpe.encode(texts):
                    counts.append(len(ids) // 4)
                    of_ids.append(hashlib.sha256(ids).hexdigest())
                    of_text.append(hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(returning_memory(run), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ``documents`` table, encoded and decoded."""
    return round_trip_digests(read_table(spark, folder, "documents"))
