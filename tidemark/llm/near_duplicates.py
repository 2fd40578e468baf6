"""Near-duplicate documents by circulant MinHash.

Two permutations give all coordinates of a signature: the first scatters the
shingles over a circle of positions, the second, shifted by one position for
each coordinate, orders them. A coordinate is the smallest order value among
the document's shingles. Runs of coordinates form bands; documents that agree
on a band are compared on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import connected_components
from tidemark.llm.storage import small, stored
from tidemark.llm.text_arrays import NOT_SPACE, mix, returning_memory, word_shingles, words
from tidemark.sources.tables import read_table

_CIRCLE_BITS = 20
BROADCAST_ROWS = 1_000_000


def _node(shingles: np.ndarray) -> int:
    """An id of a shingle set: equal sets have equal ids, different ones almost surely not."""
    return int(mix(np.cumsum(mix(shingles + np.uint64(len(shingles))))[-1:]).view(np.int64)[0])


class CirculantMinHash:
    """Signatures of ``bands * rows`` coordinates from two permutations of one circle."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        size = 1 << _CIRCLE_BITS
        order = np.random.default_rng(7).permutation(size).astype(np.int32)
        around = np.concatenate([order, order[:bands * rows]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(around, bands * rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        # The top bits of a mixed hash are the shingle's place on the circle (the first permutation).
        at = (mix(shingles) >> np.uint64(64 - _CIRCLE_BITS)).astype(np.int64)
        parts = [self.shifted[at[k:k + 256]].min(axis=0) for k in range(0, len(at), 256)]
        return parts[0] if len(parts) == 1 else np.min(parts, axis=0)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; the band's number is part of its key."""
        coords = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        key = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + coords[:, k])
        return key.view(np.int64)


def sketches(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles, node (id of its shingle set), keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(bands, rows)
        for batch in batches:
            for w in words(batch.column("text"), NOT_SPACE):
                sets = list(word_shingles(w, shingle))
                keys = [minhash.band_keys(s) if len(s) else None for s in sets]
                part = batch.slice(w.rows.start, len(sets))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "node", "keys"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        returning_memory(run), "doc_id long, text_hash long, n_shingles long, node long, keys array<long>")


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``(node, shingles)`` per row of ``docs`` that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column("text"), NOT_SPACE):
                sets = [s for s in word_shingles(w, shingle) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.select("text").mapInArrow(returning_memory(run), "node long, shingles array<long>")


def _alike(a: str | Column, b: str | Column, percent: int) -> Column:
    """Whether two shingle sets reach ``percent`` of Jaccard similarity, in whole numbers."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full shingle sets are alike."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(other, "b").join(one, "a").where(_alike("of_a", "of_b", percent)).select("a", "b")


def rare_shingle_pairs(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different labels that can be alike, losing none.

    Two sets that are alike share one of the rarest shingles of each: of n shingles,
    the n - ceil(n * percent / 100) + 1 rarest. Rows are joined on those alone, so
    text that many documents share doesn't pair them. Sets are partitioned by their
    length, so that a set can only be like one of its own partition or the next.
    """
    each = sets.join(labels, "node").select("node", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("held_by"), (F.min("label") != F.max("label")).alias("elsewhere"))
    order = Window.partitionBy("node").orderBy("held_by", "shingle")
    part = F.floor(F.log("n") / math.log(100 / percent)) if percent < 100 else F.col("n")
    rare = stored(each.join(counts, "shingle").withColumn("rank", F.row_number().over(order))
                  .where(F.col("elsewhere") & (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1))
                  .select("shingle", "node", "label", "n", "rank", part.alias("part")))
    one = rare.select(F.explode(F.array("part", F.col("part") + 1)).alias("part"), "shingle", F.col("node").alias("a"),
                      F.col("label").alias("label_a"), F.col("n").alias("n_a"), F.col("rank").alias("rank_a"), F.col("part").alias("part_a"))
    other = rare.select("part", "shingle", F.col("node").alias("b"), F.col("label").alias("label_b"), F.col("n").alias("n_b"),
                        F.col("rank").alias("rank_b"), F.col("part").alias("part_b"))
    # At the first shingle that two sets share, what is left of both must hold all that they need in common.
    left = F.least(F.col("n_a") - F.col("rank_a"), F.col("n_b") - F.col("rank_b")) + 1
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    return (one.join(other, ["shingle", "part"])
            .where((F.col("label_a") != F.col("label_b")) & (left >= needed)
                   & ((F.col("part_a") < F.col("part_b")) | (F.col("a") < F.col("b"))))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, percent: int = 75, shingle: int = 5, bands: int = 64, rows: int = 7) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if the Jaccard similarity of their sets of ``shingle``-word
    runs is at least ``percent``; a component holds all that links connect, and its
    smallest doc_id is kept. With the standard bands a pair at the threshold is
    missed with a probability of 1 in 10,000, a closer one far more rarely.

    1. Equal shingle sets count once, however many documents have them.
    2. In each band's bucket every set is compared with the bucket's first set only.
    3. Buckets that still hold sets of several components are settled exactly, by
       joining on the rarest shingles of each set.

    One row per row of ``docs``, whose other columns are not looked at. A null or
    empty text has no shingles and is linked with nothing. Rows without a doc_id
    take part; such a row is kept only if no row of its component has one. Rows
    with the same doc_id are kept or dropped together.
    """
    drawn = stored(sketches(docs, shingle, bands, rows))
    distinct = drawn.where("node IS NOT NULL").select("node", "text_hash", "keys").dropDuplicates(["node"])
    in_bands = distinct.select("node", "text_hash", F.explode("keys").alias("key"))
    shared = (in_bands.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first <> last").select("key", "first"))
    members = stored(in_bands.join(shared, "key").select("key", "first", "node", "text_hash"))

    wanted = stored(members.select("text_hash").distinct())
    texts = docs.select("text").where("text IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    sets = stored(shingle_sets(texts.join(small(wanted, BROADCAST_ROWS), "text_hash", "left_semi"), shingle)
                  .dropDuplicates(["node"]))
    stars = members.where("first <> node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(confirmed(stars, sets, percent))
    labels = connected_components(links)

    named = members.select("key", "node").join(labels, "node", "left").select(
        "key", "node", F.coalesce("label", "node").alias("label"))
    named = stored(named)
    open_keys = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    unsettled = stored(named.join(open_keys.select("key"), "key", "left_semi").select("node", "label").distinct())
    if not unsettled.isEmpty():
        rest = stored(sets.join(unsettled.select("node"), "node", "left_semi"))
        more = stored(confirmed(rare_shingle_pairs(rest, unsettled, percent), rest, percent))
        if not more.isEmpty():
            labels = connected_components(links.union(more))

    grouped = drawn.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "node").alias("label"))
    smallest = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size"))
    return grouped.join(smallest.where("size > 1"), "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    All columns stay. ``options`` go to :func:`near_duplicates`. Rows without a doc_id stay.
    """
    dropped = stored(near_duplicates(docs, **options).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct())
    return docs.join(small(dropped, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
