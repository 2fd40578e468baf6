"""Quality classifier on subword embeddings.

Words, word pairs and character n-grams are hashed to learned vectors; a document
is the average of its vectors, and a softmax layer gives the class. The model is
trained on the driver from a bounded sample of labelled documents. Scoring needs
one number per bucket, the vector's share of the log-odds, so it costs a lookup
and a sum for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import NOT_SPACE, returning_memory, runs, text_buffers, words
from tidemark.sources.tables import read_table

BUCKETS = 1 << 17
CHAR_NGRAMS = (2, 3, 4)
KEEP_AT = 0.3
_REPEATED = np.uint64(0x5EED5EED5EED5EED)


def subword_buckets(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Per run of texts, for each kind of n-gram, the hashes and how many each text owns.

    Case is kept in character n-grams and dropped in words. A word pair of equal
    words falls in one bucket, whatever the word.
    """
    data, offsets = text_buffers(texts)
    for w in words(texts, NOT_SPACE):
        raw = data[offsets[w.rows.start]:offsets[w.rows.stop]]
        points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
        begins = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        at = begins[offsets[w.rows.start:w.rows.stop + 1] - offsets[w.rows.start]]
        sizes, hashes = [], []
        for n in CHAR_NGRAMS:
            gram = runs(points, n)
            size = np.maximum(np.diff(at) - n + 1, 0)
            inside = _ranges(at[:-1], size)
            hashes.append(gram[inside])
            sizes.append(size)
        size = np.diff(w.first)
        hashes.append(w.hashes)
        sizes.append(size)
        pair = runs(w.hashes, 2)
        if len(pair):
            pair[w.hashes[1:] == w.hashes[:-1]] = _REPEATED
        size = np.maximum(size - 1, 0)
        hashes.append(pair[_ranges(w.first[:-1], size)])
        sizes.append(size)
        yield hashes, sizes


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions ``begin[i]`` to ``begin[i] + size[i]``, one run after another."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 17)).astype(np.int64)


@dataclass
class Model:
    """The log-odds of label 1: ``bias`` plus the mean of the text's ``weights``."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text; one without characters gets that of the bias."""
        out = [np.zeros(0)]
        for buckets, sizes in subword_buckets(texts):
            total, count = np.zeros(len(sizes[0])), np.zeros(len(sizes[0]))
            for b, n in zip(buckets, sizes):
                ends = np.cumsum(n)
                sums = np.concatenate([[0.0], np.cumsum(self.weights[_bucket(b)], dtype=np.float64)])
                total += sums[ends] - sums[ends - n]
                count += n
            out.append(1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1)))))
        return np.concatenate(out)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float, size: int = 16,
        epochs: int = 12, rate: float = 4.0, seed: int = 11) -> Model:
    """Train on documents given as ``(buckets, frequencies)`` by stochastic gradient descent.

    ``share`` is the share of label 1 among all labelled rows; the log-odds are
    moved there from its share in the sample.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            buckets, part = bags[i]
            if not len(buckets):
                continue
            step = rate * (1 - done / steps)
            done += 1
            mean = part @ vectors[buckets]
            z = mean @ output + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            # Rare n-grams have small parts of the average; their vectors move by the same rule.
            vectors[buckets] -= step * part[:, None] * back * len(buckets) ** 0.5
    inside = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    share = min(max(share, 1e-3), 1 - 1e-3)
    shift = np.log(share / (1 - share)) - np.log(inside / (1 - inside))
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0] + shift))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows_per_label: int = 1500) -> Model:
    """A model from at most ``rows_per_label`` documents of each label, drawn by a hash of doc_id.

    ``usable`` is a condition on doc_id that labelled rows must meet. Rows without a
    doc_id or a label are left out, and so are labels without a document. Without
    any labelled document every score is 0.5.
    """
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
    if usable is not None:
        known = known.where(usable)
    order = [F.xxhash64("doc_id"), "doc_id"]
    sample = [known.where(F.col("quality") == q).dropDuplicates(["doc_id"]).orderBy(*order).limit(rows_per_label) for q in (0, 1)]
    drawn = docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, parts = [], []
            for i in range(batch.num_rows):
                for buckets, _ in subword_buckets(batch.column("text").slice(i, 1)):
                    ids, n = np.unique(_bucket(np.concatenate(buckets)), return_counts=True)
                    found.append(ids.astype(np.int32))
                    parts.append((n / max(n.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("quality").cast(pa.int32()), pa.array(found, pa.list_(pa.int32())),
                pa.array(parts, pa.list_(pa.float32()))], ["doc_id", "quality", "buckets", "parts"])

    rows = drawn.mapInArrow(returning_memory(bags), "doc_id long, quality int, buckets array<int>, parts array<float>").toArrow().sort_by("doc_id")
    share = known.agg(F.avg("quality")).first()[0]
    if not rows.num_rows:
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    unpack = lambda name: [x.values.to_numpy() for x in rows.column(name)]
    return fit(list(zip(unpack("buckets"), unpack("parts"))), rows.column("quality").to_numpy(), share)


def score_documents(docs: DataFrame, model: Model, keep_at: float = KEEP_AT, columns: list[str] | None = None) -> DataFrame:
    """The ``columns`` (else all) of ``docs`` with ``score`` and ``predicted`` for every whole text.

    A null text counts as empty. Columns named score or predicted are replaced.
    """
    kept = [c for c in columns or docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column("text"))
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(scores), pa.array((scores >= keep_at).astype(np.int32))], [*kept, "score", "predicted"])

    schema = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(returning_memory(run), schema)


def good_documents(docs: DataFrame, model: Model, keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of ``docs`` whose whole text scores at least ``keep_at``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text")) >= keep_at))

    return docs.mapInArrow(returning_memory(run), docs.schema)


def _remainder(n: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def learned_model(spark: SparkSession, docs: DataFrame, folder: str) -> Model:
    """A model from the ``labels`` table, which leaves a fifth of the documents for measuring it."""
    return train(docs, read_table(spark, folder, "labels"), _remainder(5) != 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, learned_model(spark, docs, folder), columns=["doc_id"]).select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
