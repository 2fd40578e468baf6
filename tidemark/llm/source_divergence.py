"""How the sources of each language differ in their words, from term to term and from source to source.

Each source prices a term by its smoothed frequency there. Two sources of a language
diverge by the squared difference of their prices, summed over all terms of the
language. Many terms share a price, so terms are not compared one by one: a matrix
marks which price each source gives to each term, its product with its transpose
counts the terms for every two prices, and only those counts are priced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import small, stored
from tidemark.sources.tables import read_table

SCALE = 1_000_000_000
COUNTED_TERMS = 400_000
BROADCAST_ROWS = 10_000

# Letters and all characters beyond ASCII make terms; A to Z are lower-cased and all other bytes part them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, in_docs``: occurrences, and documents with the term, summed over some of the rows.

    A term can have several rows. Whole texts are counted; nulls count as ''.
    """

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, in_docs) in counts.items():
            terms = list(n)
            for k in range(0, len(terms), 50_000):
                part = terms[k:k + 50_000]
                same = lambda value: pa.array([value] * len(part), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [same(lang), same(source), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array(map(n.__getitem__, part), pa.int64()), pa.array(map(in_docs.__getitem__, part), pa.int64())],
                    ["lang", "source", "term", "n", "in_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = {}, 0
        for batch in batches:
            for text, lang, source in zip(batch.column("text"), batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                found = text.as_py().encode("utf-8").translate(_TERM_BYTES).split()
                n, in_docs = counts.setdefault((lang, source), (Counter(), Counter()))
                size -= len(n)
                n.update(found)
                in_docs.update(set(found))
                size += len(n)
                if size > COUNTED_TERMS:
                    yield from rows(counts)
                    counts, size = {}, 0
        yield from rows(counts)

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return docs.select(*filled).mapInArrow(run, "lang string, source string, term string, n long, in_docs long")


def price(n: Column, total: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / total)``, divided in two steps so that no product overflows up to 10 ** 14 terms."""
    scaled = (n + 1) * F.lit(SCALE // 32_000)
    whole = lambda a: F.call_function("div", a, total)
    return whole(scaled) * F.lit(32_000) + whole((scaled % total) * F.lit(32_000)) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row for each term, a column for each price that a source gives: the matrix, and the columns' prices and sources."""
    keys, column = np.unique(prices + (np.arange(prices.shape[1]) << 32), return_inverse=True)
    marks = np.zeros((len(prices), len(keys)), np.float32)
    marks[np.arange(len(prices))[:, None], column.reshape(prices.shape)] = 1
    return marks, keys & 0xFFFFFFFF, keys >> 32


def summed_divergence(left: np.ndarray, right: np.ndarray, columns: int = 768) -> np.ndarray:
    """``floor((p - q) ** 2 / q)`` summed over the terms (rows), for every p of a ``left`` and q of a ``right`` source.

    Terms are taken in tiles of similar frequency, so that a tile has few different
    prices; one with more than ``columns`` is halved. Counts in a product stay far
    below 2 ** 24, where 32-bit floats are exact; sums are 64-bit integers.
    """
    total = np.zeros((left.shape[1], right.shape[1]), np.int64)
    order = np.argsort(left.sum(axis=1) + right.sum(axis=1), kind="stable")
    tiles = [order[k:k + 2048] for k in range(0, len(order), 2048)]
    while tiles:
        tile = tiles.pop()
        a, p, i = _indicators(left[tile])
        b, q, j = (a, p, i) if right is left else _indicators(right[tile])
        if len(p) + len(q) > 2 * columns and len(tile) > 16:
            tiles += [tile[:len(tile) // 2], tile[len(tile) // 2:]]
            continue
        joint = a.T @ b
        x, y = np.nonzero(joint)
        d = p[x] - q[y]
        np.add.at(total, (i[x], j[y]), joint[x, y].astype(np.int64) * (d * d // q[y]))
    return total


def _pair_sums(prices: DataFrame, block: int) -> DataFrame:
    """``lang, place, other, value``: the divergence of two sources, by their places, from the prices that blocks of sources give."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("lang", "a", "b"))))
            out = []
            for key in dict.fromkeys(keys):
                rows = batch.filter(pa.array([k == key for k in keys]))
                matrix = lambda c: np.array(rows.column(c).flatten().to_numpy(zero_copy_only=False), np.int64).reshape(rows.num_rows, -1)
                left = matrix("left")
                right = left if key[1] == key[2] else matrix("right")
                sums = [(key[1], key[2], summed_divergence(left, right))]
                if right is not left:
                    sums.append((key[2], key[1], summed_divergence(right, left)))
                out += [(key[0], block * a + i, block * b + j, v) for a, b, s in sums for (i, j), v in np.ndenumerate(s) if v]
            columns = list(zip(*out)) or [()] * 4
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(map(int, c) if k else c, t) for k, (c, t) in enumerate(zip(columns, types))],
                                             ["lang", "place", "other", "value"])

    return prices.mapInArrow(run, "lang string, place int, other int, value long").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, block: int = 32) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every pair of ``lang`` and ``source`` that occurs.

    A term counts in a language if at least ``least_docs`` of its documents hold it.
    Part ``pair`` ranks all other sources of the language by how far the source
    diverges from them. Part ``term`` ranks the terms that the source holds and uses
    more than the whole language does, down to rank ``top_terms``. Ties are in the
    order of the UTF-8 bytes. Sources are compared in blocks of ``block``. Null texts, languages and sources count as ''; repeated
    rows count each time; a source without terms still has its pairs. An empty table
    gives no rows.
    """
    partial = term_counts(docs).repartition("lang", "term")
    by_source = partial.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("in_docs").alias("in_docs"))
    # As many entries as the language has sources.
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("in_docs").alias("in_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = stored(terms.where(F.col("in_docs") >= least_docs).drop("in_docs"))

    found = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n"))
    names = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    zero = lambda c: F.coalesce(c, F.lit(0))
    sources = stored(
        names.join(found, ["lang", "source"], "left").join(languages.withColumnRenamed("n", "lang_n"), "lang", "left").select(
            "lang", "source", (zero("n") + zero("terms")).alias("total"), (zero("lang_n") + zero("terms")).alias("lang_total"),
            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")))

    blocks = sources.groupBy("lang", F.floor(F.col("place") / block).cast("int").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "source", "total"))).alias("members"))
    a, b = (blocks.select("lang", F.col("block").alias(x), F.col("members").alias(f"members_{x}")) for x in "ab")
    two = stored(a.join(b, "lang").where("a <= b"))
    counts = F.map_from_entries("counts")
    given = lambda members: F.transform(members, lambda m: price(F.coalesce(F.try_element_at(F.col("found"), m["source"]), F.lit(0)), m["total"]))
    prices = kept.select("lang", counts.alias("found")).join(small(two, BROADCAST_ROWS), "lang").select(
        "lang", "a", "b", given("members_a").alias("left"), F.when(F.col("a") != F.col("b"), given("members_b")).alias("right"))
    sums = _pair_sums(prices, block)
    other = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = (sources.join(other, "lang").where("place != other").join(sums, ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", zero("value").alias("value")))

    held = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts")).join(small(
        sources.select("lang", "source", "total", "lang_total"), BROADCAST_ROWS), ["lang", "source"])
    priced = held.select("lang", "source", "term", price(F.col("n"), F.col("total")).alias("p"), price(F.col("lang_n"), F.col("lang_total")).alias("q"))
    used_more = priced.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df: df.withColumn("rank", place)
    return ranked(pairs).unionByName(ranked(used_more).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ, in each language."""
    return source_divergence(read_table(spark, folder, "documents"))
