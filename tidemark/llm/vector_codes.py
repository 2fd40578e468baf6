"""Short codes for vectors: each part of a vector is named by the nearest entry of a small codebook.

All arithmetic is on integers, so codes do not depend on how rows are spread. The
search for the nearest entry remembers coarse cells: in a cell, an entry that is
farther away at its nearest corner than another at its farthest can never win, so
only the other entries are compared with the parts that fall there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import small, stored
from tidemark.sources.tables import read_table

SCALE = 4096
#: Vectors with a component beyond this are left out, as those with infinite ones: their squares need more than 64 bits.
LARGEST = 1 << 14
REMEMBERED_CELLS = 200_000


class CellMemo:
    """The nearest of ``entries`` (one row each) to many points, by remembered cells of edge ``2 ** bits``."""

    def __init__(self, entries: np.ndarray, bits: int = 9):
        self.entries, self.bits = entries, bits
        self.place: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(entries)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries are nearest to some point of it, ties included."""
        low = (cells << self.bits)[:, None, :]
        high = low + (1 << self.bits) - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(high - self.entries))
        return (least * least).sum(axis=2) <= (most * most).sum(axis=2).min(axis=1)[:, None]

    def _cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different cells of the points, and which of them each point is in."""
        cells = points >> self.bits
        factors = np.random.default_rng(7).integers(1, 1 << 62, cells.shape[1]) | 1
        _, first, inverse = np.unique(cells @ factors, return_index=True, return_inverse=True)
        if (cells[first][inverse] == cells).all():
            return cells[first], inverse
        found, inverse = np.unique(cells, axis=0, return_inverse=True)  # two cells share a hash
        return found, inverse.reshape(-1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry, the lower one in a tie, and its squared distance."""
        cells, inverse = self._cells(points)
        keys = [c.tobytes() for c in cells]
        if len(self.place) + len(keys) > REMEMBERED_CELLS:
            self.place, self.possible = {}, self.possible[:0]
        new = [k for k, key in enumerate(keys) if key not in self.place]
        if new:
            self.place.update((keys[k], len(self.possible) + i) for i, k in enumerate(new))
            self.possible = np.concatenate([self.possible, self._candidates(cells[new])])
        at = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))
        row, entry = np.nonzero(self.possible[at[inverse]])
        apart = points[row] - self.entries[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        begin = np.searchsorted(row, np.arange(len(points)))
        least = np.minimum.reduceat(distance, begin)
        hit = np.flatnonzero(distance == least[row])
        return entry[hit[np.searchsorted(row[hit], np.arange(len(points)))]], least


def _assigned(vectors: pa.Array, memos: list[CellMemo]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per part: the points, their entries and their squared distances."""
    matrix = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), len(memos), -1)
    for k, memo in enumerate(memos):
        points = np.ascontiguousarray(matrix[:, k])
        yield points, *memo.nearest(points)


def whole_vectors(rows: DataFrame, parts: int) -> DataFrame:
    """``vec_id, label, vector``: the embeddings as integers, ``floor(SCALE * x)``.

    Left out are null vectors, those with a null, infinite or far too large component,
    and those that cannot be cut into ``parts`` or differ in length from that of the smallest vec_id.
    """
    good = rows.select("vec_id", "label", "embedding").where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))  # NaN is above every number
        & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = good.agg(F.min_by(F.size("embedding"), F.col("vec_id"))).first()[0]
    return good.where(F.size("embedding") == F.lit(first)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x * F.lit(float(SCALE))).cast("int")).alias("vector"))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of ``parts, entries, components``, learned from all rows of ``vectors``.

    They start as the vectors of the smallest vec_ids, fewer if there are fewer rows.
    In each round an entry moves to the mean of its parts, rounded down; one without
    parts stays. Only sums for each entry leave the executors.
    """
    start = vectors.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.vector for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            memos = [CellMemo(b) for b in books]
            total = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)  # the last component counts
            for batch in batches:
                for k, (points, entry, _) in enumerate(_assigned(batch.column("vector"), memos) if batch.num_rows else ()):
                    np.add.at(total[k], entry, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            place = [pa.array(p.reshape(-1).astype(np.int32)) for p in np.indices(total.shape)]
            yield pa.RecordBatch.from_arrays([*place, pa.array(total.reshape(-1))], ["part", "entry", "component", "total"])

        found = (vectors.select("vector").mapInArrow(sums, "part int, entry int, component int, total long")
                 .groupBy("part", "entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        exact = {(r.part, r.entry, r.component): int(r.total) for r in found}
        n = books.shape[2]
        books = np.array([[[exact[p, e, c] // exact[p, e, n] if exact[p, e, n] else int(books[p, e, c]) for c in range(n)]
                           for e in range(books.shape[1])] for p in range(parts)], np.int64)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hexadecimal digits for each part, and the summed squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(b) for b in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = np.zeros((batch.num_rows, len(memos)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for k, (_, entry, distance) in enumerate(_assigned(batch.column("vector"), memos)):
                codes[:, k] = entry
                error += distance
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    schema = vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long")
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, schema)


def codebook_text(books: np.ndarray) -> str:
    """All components of all entries, by part and entry, as decimal numbers with commas between them."""
    return ",".join(map(str, books.reshape(-1).tolist()))


def compress(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for the ``embedding`` of each row that has a whole one.

    ``label_error`` sums the errors of all rows with the same label; those without a
    label count together. Repeated rows count each time; equal vectors have equal
    codes. See :func:`whole_vectors` for the rows left out.
    """
    vectors = stored(whole_vectors(rows, parts))
    books = learn_codebooks(vectors, parts, entries, rounds)
    coded = stored(encode_vectors(vectors, books))
    labels = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return coded.join(small(labels, 1_000_000), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(codebook_text(books)), 256).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the vectors in ``embeddings``."""
    return compress(read_table(spark, folder, "embeddings"))
