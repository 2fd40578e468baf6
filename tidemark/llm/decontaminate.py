"""Benchmark decontamination on a distributed positional inverted index.

Whole documents are packed into shards. A shard lists, for each of its words, the
positions where it stands. To find a benchmark passage, the position lists of its
words are intersected, shifted by each word's place in the passage, from the rarest
word to the most frequent. The index is written once and can be searched again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import scratch_path, small, stored
from tidemark.llm.text_arrays import ALPHANUMERIC, returning_memory, words
from tidemark.sources.tables import read_table

WINDOW = 13
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20
BROADCAST_ROWS = 1_000_000
_INDEX = "doc_ids array<long>, first binary, terms binary, begins binary, positions binary"


def write_index(docs: DataFrame, target: str) -> None:
    """Index every word of every whole text of ``docs``.

    One row per shard of about 8 MB of text (a longer text has its own): the doc_ids,
    the first position of each document, the sorted word hashes, where each word's
    positions begin, and all positions. A free position follows every document, so no
    passage runs on into the next. Null texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text"), ALPHANUMERIC, SHARD_BYTES):
                n = len(w.first) - 1
                order = np.argsort(w.hashes, kind="stable")
                ranked = w.hashes[order]
                begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
                document = np.repeat(np.arange(n), np.diff(w.first))
                positions = (np.arange(len(order)) + document).astype("<i4")[order]
                columns = [(w.first + np.arange(n + 1)).astype("<i4"), ranked[begins],
                           np.append(begins, len(ranked)).astype("<i4"), positions]
                ids = batch.column("doc_id").slice(w.rows.start, n).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids], pa.list_(pa.int64())), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                    ["doc_ids", "first", "terms", "begins", "positions"])

    # Rows are large: the writer must look at its buffers after each one.
    (docs.select("doc_id", "text").mapInArrow(returning_memory(run), _INDEX).write.option("compression", "zstd")
     .option("parquet.enable.dictionary", "false").option("parquet.page.size.row.check.min", "1")
     .option("parquet.page.size.row.check.max", "4").parquet(target))


@dataclass
class Passages:
    """The distinct word windows of some benchmark items."""

    windows: list[np.ndarray]
    items: list[list[str]]


def passages(items: list[tuple[str, str]], window: int = WINDOW) -> Passages:
    """Windows of ``window`` words of each ``(item_id, text)``; an item of fewer words is one window."""
    found: dict[bytes, np.ndarray] = {}
    owners: dict[bytes, set[str]] = defaultdict(set)
    names = [i for i, _ in items]
    for w in words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC):
        for name, a, b in zip(names[w.rows], w.first[:-1].tolist(), w.first[1:].tolist()):
            for k in range(a, max(b - window, a) + 1 if b > a else a):
                part = w.hashes[k:min(k + window, b)]
                found[part.tobytes()] = part
                owners[part.tobytes()].add(name)
    return Passages(list(found.values()), [sorted(owners[k]) for k in found])


class Shard:
    """The position lists of one row of the index."""

    def __init__(self, terms: bytes, begins: bytes, positions: bytes):
        self.terms, self.begins = np.frombuffer(terms, np.uint64), np.frombuffer(begins, "<i4")
        self.positions = np.frombuffer(positions, "<i4")

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in this shard, -1 if it doesn't occur."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.begins[term]:self.begins[term + 1]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Where the words stand one after another: the position of the first."""
        rarest = np.argsort(self.begins[terms + 1] - self.begins[terms], kind="stable").tolist()
        starts = self.postings(terms[rarest[0]]) - rarest[0]
        for k in rarest[1:]:
            if not len(starts):
                break
            places = self.postings(terms[k])
            at = np.minimum(np.searchsorted(places, starts + k), len(places) - 1)
            starts = starts[places[at] == starts + k]
        return starts

    def proximity(self, terms: np.ndarray, within: int) -> np.ndarray:
        """Where the rarest word has all others within so many words, in any order."""
        terms = np.unique(terms)
        terms = terms[np.argsort(self.begins[terms + 1] - self.begins[terms], kind="stable")]
        near = self.postings(terms[0])
        for t in terms[1:]:
            if not len(near):
                break
            places = self.postings(t)
            at = np.searchsorted(places, near - within)
            near = near[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= near + within)]
        return near


def _search(index: DataFrame, wanted: Passages, within: int) -> DataFrame:
    """Per document of the index: its words, the positions hit, and the items found."""
    sizes = np.array([len(w) for w in wanted.windows], np.int64)
    every = np.concatenate(wanted.windows) if len(sizes) else np.zeros(0, np.uint64)
    distinct, spelled = np.unique(every, return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    schema = "shard long, row int, doc_id long, n_words long, hits array<int>, items array<string>, near array<string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name: batch.column(name)[i].as_py()
                shard, first = Shard(value("terms"), value("begins"), value("positions")), np.frombuffer(value("first"), "<i4")
                terms = shard.lookup(distinct)[spelled]
                present = np.minimum.reduceat(terms, cuts[:-1]) >= 0 if len(sizes) else np.zeros(0, bool)
                hits, items, near = defaultdict(list), defaultdict(set), defaultdict(set)
                for k in np.flatnonzero(present).tolist():
                    own = terms[cuts[k]:cuts[k + 1]]
                    starts = shard.phrase(own)
                    for d, s in zip((np.searchsorted(first, starts, "right") - 1).tolist(), starts.tolist()):
                        hits[d].append(np.arange(s, s + len(own)) - first[d])
                        items[d].update(wanted.items[k])
                    around = shard.proximity(own, within)
                    for d in np.unique(np.searchsorted(first, around, "right") - 1).tolist():
                        near[d].update(wanted.items[k])
                ids, n = value("doc_ids"), len(first) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([value("shard")] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(ids, pa.int64()),
                    pa.array(np.diff(first).astype(np.int64) - 1),
                    pa.array([np.unique(np.concatenate(hits[d])) if d in hits else [] for d in range(n)], pa.list_(pa.int32())),
                    pa.array([sorted(items[d]) if d in items else [] for d in range(n)], pa.list_(pa.string())),
                    pa.array([sorted(near[d]) if d in near else [] for d in range(n)], pa.list_(pa.string()))],
                    ["shard", "row", "doc_id", "n_words", "hits", "items", "near"])

    return index.withColumn("shard", F.monotonically_increasing_id()).mapInArrow(returning_memory(run), schema)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, within: int = 2 * WINDOW) -> DataFrame:
    """How much of each document stands in ``benchmark(item_id, text)``.

    Words are runs of letters and digits, A to Z lower-cased. A document word is hit
    if it lies in an occurrence of ``window`` consecutive words of an item, or of the
    whole item if that has fewer. A document is contaminated if a twentieth of its
    words is hit.

    Returns doc_id, n_words, n_hit, n_items (items with occurrences), items_sha256 (of
    their ids, sorted as text), contaminated, and n_near: items of which some window's
    words all stand within ``within`` words, in any order. One row per row of ``docs``;
    a null text has no words. Items without an id or a word are left out. The benchmark
    is searched in blocks of a bounded size, so it may be large.
    """
    spark, target = docs.sparkSession, scratch_path(docs.sparkSession)
    write_index(docs, target)
    index = spark.read.schema(_INDEX).parquet(target)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = _search(index, passages([tuple(r) for r in block], window), within)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        together = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
        found = found.groupBy("shard", "row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), together("hits"), together("items"), together("near"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all columns stay, and so do rows without a doc_id."""
    found = stored(contamination(docs, benchmark).where("contaminated AND doc_id IS NOT NULL").select("doc_id").distinct())
    return docs.join(small(found, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
