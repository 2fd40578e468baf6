"""Similarity self-join over distinct text values.

Finds every pair of items whose matching-blocks ratio (``sim``) reaches a
threshold:

1. Items are sorted by block and by how many characters of each of five groups
   they have, and cut into tiles of equal size. Only tiles that share a block, with
   characters that can still reach the threshold, are compared; each pair of tiles
   is one unit of work. Within it, neighbours in that order are compared only with
   texts that pass the same bound, so the more texts there are, the smaller the part
   that is compared. Where most items were compared before, tiles without a new one
   are not compared with each other.
2. Matching blocks consist of common characters, so two texts may differ in few
   characters only. Each text has a signature in which every character flips one
   bit; texts with more different bits than that are ruled out, at a few
   nanoseconds for a pair. The others have their common characters counted. For
   long texts, whose signatures all differ alike, these are counted for all pairs
   by one matrix product instead: a row for each text, a column for each character
   and number of occurrences.
3. Matching blocks also form a common subsequence. The longest one, found with a
   few integer operations for each character, rules out nearly all others.
4. ``sim`` is computed for the pairs that are left. Both this and the step before
   handle thousands of pairs at once; only long texts are compared one by one.

Every bound is necessary for ``sim >= t`` in either direction, so no pair is
lost. The number of tile pairs grows with the square of the largest block;
blocking keys (for example a company) keep it small.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ranking import global_rank
from tidemark.functions.similarity import sim
from tidemark.functions.text_pairs import LONG, TextPairs
from tidemark.session import shared_dir

_EPS = 1e-9
_MOST_TASKS = 20_000
#: Least texts of a tile, and most characters where there are many texts: larger tiles are sent to fewer tasks.
_TILE, _TILE_LETTERS = 8192, 1 << 20
#: Occurrences of a character beyond this many are counted together for the whole text.
_LEVELS = 32
#: Texts that may differ in up to so many characters are first compared by 64 bits, or by 128.
_FEW_FLIPS = {9: 1, 20: 2}
#: Texts that are compared with some neighbours in one step; what is computed for them stays in the processor's cache.
_AT_ONCE = 4096
#: The group of each character: frequent letters are dealt out evenly, so that each group tells texts apart.
_GROUPS = 5
_GROUP = np.arange(256) % _GROUPS
_GROUP[np.frombuffer(b"etaoinsrhldcumfpgwybvkxjqz", np.uint8)] = [min(i % 10, 9 - i % 10) for i in range(26)]


def _character_counts(texts: list[str], classes: int = 256) -> np.ndarray:
    """How often each character occurs in each text; different characters can share one of the ``classes``."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) % classes
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return np.bincount(rows * classes + points, minlength=len(texts) * classes).reshape(len(texts), classes)


def _common_characters(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product has, for all pairs of rows, the summed minima of their counts up to ``_LEVELS``."""
    most = np.minimum(np.minimum(a.max(axis=0), b.max(axis=0)), _LEVELS)
    columns, level = np.repeat(np.arange(len(most)), most), np.concatenate([np.arange(1, m + 1) for m in most])
    return (a[:, columns] >= level).astype(np.float32), (b[:, columns] >= level).astype(np.float32)


def _positions(text: str) -> dict[str, int]:
    """For each character, the bits of its places."""
    found: dict[str, int] = {}
    for i, c in enumerate(text):
        found[c] = found.get(c, 0) | 1 << i
    return found


def longest_common_subsequence(positions: dict[str, int], length: int, other: str) -> int:
    """Its length for a text, given by the ``positions`` of its characters, and ``other``."""
    full = (1 << length) - 1
    free = full
    for c in other:
        taken = free & positions.get(c, 0)
        free = (free + taken | free - taken) & full
    return length - free.bit_count()


def _flips(places: np.ndarray) -> np.ndarray:
    """Four words of 64 bits for each of ``places`` (0 to 255), with the bit of that place."""
    return np.where(places[:, None] >> 6 == np.arange(4), np.uint64(1) << (places[:, None] & 63).astype(np.uint64), np.uint64(0))


def _signatures(counts: np.ndarray) -> np.ndarray:
    """256 bits for each text, of which each of its characters flips one: two texts differ in no fewer characters than bits.

    What tells texts apart best, such as a second ``a`` that half of them have, comes first, so that the bits of the first places are shared last.
    """
    found = np.zeros((len(counts), 4), np.uint64)
    used = np.flatnonzero(counts.any(axis=0))
    levels = min(int(counts.max(initial=0)), _LEVELS)
    share = np.array([(counts[:, used] >= level).mean(axis=0) for level in range(1, levels + 1)]).reshape(levels, len(used))
    places = np.empty(share.size, np.int64)
    places[np.argsort(np.abs(share.ravel() - 0.5), kind="stable")] = np.arange(share.size) % 256
    for c, own in zip(used, places.reshape(share.shape).T):
        first = np.vstack([np.zeros((1, 4), np.uint64), np.bitwise_xor.accumulate(_flips(own), axis=0)])
        found ^= first[np.minimum(counts[:, c], levels)]
    return found


def _enough_common(counts: np.ndarray, size: np.ndarray, cut: int, start: int, threshold: float) -> Callable[[slice, np.ndarray], np.ndarray]:
    """A function that tells which pairs of ``some`` texts before ``cut`` with ``others`` from ``start`` on have enough common characters."""
    a, b = _common_characters(counts[:cut], counts[start:])
    more = np.maximum(counts - _LEVELS, 0).sum(axis=1).astype(np.float32)
    # Two more columns take off what a pair needs, so that pairs with enough come out above zero. The slack is for rounding.
    need = (threshold / 2 * size).astype(np.float32)[:, None]
    slack = np.float32(0.01 + 1e-6 * size.max())
    a = np.hstack([a, slack - need[:cut], np.ones((cut, 1), np.float32)])
    b = np.hstack([b, np.ones((len(b), 1), np.float32), -need[start:]])

    def found(some: slice, others: np.ndarray) -> np.ndarray:
        enough = a[some] @ b[others].T
        if more.any():
            enough += np.minimum.outer(more[some], more[start:][others])
        return enough > 0

    return found


def _letter_groups(counts: np.ndarray) -> np.ndarray:
    """How many characters of each group occur in each text: a column for each group."""
    used = np.flatnonzero(counts.any(axis=0))
    return (counts[:, used].astype(np.float32) @ (_GROUP[used, None] == np.arange(_GROUPS)).astype(np.float32)).astype(np.int32)


def _few_set(flags: np.ndarray) -> np.ndarray:
    """The places of the true values in flattened ``flags``, of which there are few: eight are looked at in one step."""
    flat = flags.ravel()
    whole = len(flat) & ~7
    near = (np.flatnonzero(flat[:whole].view(np.uint64))[:, None] * 8 + np.arange(8)).ravel()
    return np.concatenate([near[flat[near]], np.flatnonzero(flat[whole:]) + whole])


def _possible_pairs(texts: list[str], rows: pa.StructArray, cut: int, threshold: float, most: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of pairs that can be similar: one before ``cut`` with one from there on, or any two if nothing follows ``cut``."""
    size, new = np.array([len(t) for t in texts]), rows.field("new").to_numpy(zero_copy_only=False)
    key = np.zeros(len(texts), np.int64)
    for column in rows.field("key").flatten().to_numpy(zero_copy_only=False).reshape(len(texts), -1).T:
        part = pa.array(column).dictionary_encode()
        key = np.unique(key * len(part.dictionary) + part.indices.to_numpy(), return_inverse=True)[1]
    start = cut if cut < len(texts) else 0
    counts = _character_counts(texts)
    groups = _letter_groups(counts)
    # Texts with like characters follow each other, so that few others can be similar to any of some neighbours.
    place = np.lexsort((*groups.T[::-1], key, np.arange(len(texts)) >= cut))
    counts = counts[:, counts.any(axis=0)].astype(np.int32)[place]
    size, new, key, groups = size[place], new[place], key[place], groups[place]
    apart = 1.0 - threshold
    words = next((n for most_flips, n in _FEW_FLIPS.items() if apart * 2 * np.median(size) <= most_flips), 0)
    if words:
        step, signatures = 32, _signatures(counts)
        short = np.bitwise_xor.reduce(signatures.reshape(len(texts), -1, words), axis=1).T.copy()
        used = counts.astype(np.float32)
        ones = np.ones(used.shape[1], np.float32)
    else:
        step, enough = 512, _enough_common(counts, size, cut, start, threshold)
    # Neighbours with equal keys and groups, and so equal lengths, are ruled out together.
    alike = np.column_stack([key, groups])[start:]
    first = np.flatnonzero(np.r_[True, (alike[1:] != alike[:-1]).any(axis=1)])
    times = np.diff(np.r_[first, len(alike)])
    alike_key, *columns = alike[first].T.copy()
    left, left_each = apart * size[start:][first] + _EPS, apart * size[start:] + _EPS

    def possible(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = (key[i] == key[j]) & (new[i] | new[j]) & (size[i] + size[j] > 0) & (i < j)
        i, j = i[kept], j[kept]
        if words:
            kept = sum(np.bitwise_count(w[i] ^ w[j]).astype(np.int64) for w in signatures.T) <= apart * (size[i] + size[j]) + _EPS
            i, j = i[kept], j[kept]
            kept = 2 * (np.minimum(used[i], used[j]) @ ones) >= threshold * (size[i] + size[j]) - _EPS
            i, j = i[kept], j[kept]
        i, j = place[i], place[j]
        return np.minimum(i, j), np.maximum(i, j)

    held, pairs = [], 0
    for s in range(0, cut, step):
        some = slice(s, min(s + step, cut))
        longest = size[some].max()
        # A text differs from each of them at least by the characters that it has of a group beyond their most, or short of their least.
        differ = sum(np.maximum(np.maximum(least - column, column - top), 0) for column, least, top in zip(columns, groups[some].min(axis=0), groups[some].max(axis=0)))
        near = np.repeat((differ <= left + apart * longest) & (alike_key >= key[s]) & (alike_key <= key[some.stop - 1]), times)
        if not start:
            near[:s + 1] = False
        every = np.flatnonzero(near)
        for c in range(0, len(every), _AT_ONCE):
            others = every[c:c + _AT_ONCE]
            if words:
                flips = np.bitwise_count(short[0][some, None] ^ short[0][start:][others])
                for w in short[1:]:
                    flips += np.bitwise_count(w[some, None] ^ w[start:][others])
                found = _few_set(flips <= np.minimum(left_each[others] + apart * longest, 255).astype(np.uint8))
            else:
                found = _few_set(enough(some, others))
            i, j = np.divmod(found, len(others))
            held.append((i + s, others[j] + start))
            pairs += len(i)
            if pairs >= most:
                yield possible(*map(np.concatenate, zip(*held)))
                held, pairs = [], 0
    if pairs:
        yield possible(*map(np.concatenate, zip(*held)))


def _ratios(texts: list[str], short: TextPairs, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``sim`` of each pair of lower-cased texts."""
    total = short.lengths[i] + short.lengths[j]
    plain = (short.lengths[i] > 0) & (short.lengths[j] > 0)
    out = np.zeros(len(i))
    out[plain] = 2.0 * short.matching_characters(i[plain], j[plain]) / total[plain]
    for k in np.flatnonzero(~plain):
        out[k] = sim(texts[i[k]], texts[j[k]])
    return out


def _similar(rows: pa.StructArray, cut: int, threshold: float, upper: float | None, both: bool, step: int = 1 << 16) -> Iterator[tuple]:
    """``first, second, forth, back``: the places of similar pairs of two tiles, in their order, and their similarity."""
    texts = [t.lower() for t in rows.field("value").to_pylist()]
    size = np.array([len(t) for t in texts])
    short = TextPairs([t if len(t) < LONG else "" for t in texts])
    order = rows.field("order").flatten().to_numpy().reshape(len(texts), -1)
    for every_i, every_j in _possible_pairs(texts, rows, cut, threshold):
        for s in range(0, len(every_i), step):
            i, j = every_i[s:s + step], every_j[s:s + step]
            common = short.common_subsequences(i, j)
            last = None
            for k in np.flatnonzero((size[i] >= LONG) | (size[j] >= LONG)):
                if i[k] != last:
                    last, positions = i[k], _positions(texts[i[k]])
                common[k] = longest_common_subsequence(positions, len(texts[i[k]]), texts[j[k]])
            left = 2 * common >= threshold * (size[i] + size[j]) - _EPS
            i, j = i[left], j[left]
            before, tied = np.zeros(len(i), bool), np.ones(len(i), bool)
            for field in order.T:
                before |= tied & (field[i] < field[j])
                tied &= field[i] == field[j]
            first, second = np.where(before, i, j), np.where(before, j, i)
            forth = _ratios(texts, short, first, second)
            back = _ratios(texts, short, second, first) if both else forth
            found = np.maximum(forth, back) >= threshold
            if upper is not None:
                found &= forth < upper
            yield first[found], second[found], forth[found], back[found]


def _with_letters(rows: DataFrame) -> DataFrame:
    """``rows`` with ``letters``: how many characters of each group the lower-cased ``value`` has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.lower() for t in batch.column("value").to_pylist()]
            found = pa.array(list(_letter_groups(_character_counts(texts))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "letters"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("letters", T.ArrayType(T.IntegerType()))]))


def _tiles(items: DataFrame, block: list[str], new: str | None, size: int | None) -> DataFrame:
    """``tile, rows``: tiles of neighbours by block and characters, the new items apart."""
    order = items.schema["ord"].dataType
    fields = [f"ord.{f}" for f in order.names] if isinstance(order, T.StructType) else ["ord"]
    rows = items.dropna(subset=[*block, "value"]).select(
        F.array(*[F.col(c).cast("string") for c in block]).cast("array<string>").alias("key"), "id",
        F.array(*[F.col(f).cast("long") for f in fields]).alias("order"), "value", (F.lit(True) if new is None else F.col(new)).alias("new"))
    shared_dir(items.sparkSession)
    ranked = global_rank(_with_letters(rows), [F.col("new"), F.col("key"), F.col("letters"), F.col("id")], "rank")
    if size is None:
        count, length = ranked.agg(F.count("*"), F.avg(F.length("value"))).first()
        size = int(max(_TILE, min(count / 12, _TILE_LETTERS / max(length or 0, 32))))
    return ranked.groupBy(F.floor((F.col("rank") - 1) / size).alias("tile")).agg(
        F.collect_list(F.struct("key", "id", "order", "value", "new", "letters")).alias("rows")).checkpoint(eager=True)


def _compared_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """``a, b`` with ``a <= b``: the tiles that can hold a similar pair with a new item."""
    letters = [F.col("letters")[g] for g in range(_GROUPS)]
    blocks = tiles.select("tile", F.inline("rows")).groupBy("tile", "key").agg(
        F.max(sum(letters[1:], letters[0])).alias("longest"), F.max("new").alias("new"),
        *[F.min(n).alias(f"least{g}") for g, n in enumerate(letters)], *[F.max(n).alias(f"most{g}") for g, n in enumerate(letters)])
    side = lambda x: blocks.select("key", *[F.col(c).alias(f"{c}_{x}") for c in blocks.columns if c != "key"])
    differ = [F.greatest(F.col(f"least{g}_a") - F.col(f"most{g}_b"), F.col(f"least{g}_b") - F.col(f"most{g}_a"), F.lit(0)) for g in range(_GROUPS)]
    return side("a").join(side("b"), "key").where(
        (F.col("tile_a") <= F.col("tile_b")) & (F.col("new_a") | F.col("new_b"))
        & (sum(differ[1:], differ[0]) <= F.lit(1.0 - threshold) * (F.col("longest_a") + F.col("longest_b")) + F.lit(_EPS))
    ).select(F.col("tile_a").alias("a"), F.col("tile_b").alias("b")).distinct()


def similar_pairs(
    items: DataFrame,
    threshold: float,
    block: Sequence[str] = (),
    upper: float | None = None,
    both_directions: bool = False,
    new: str | None = None,
    tile: int | None = None,
) -> DataFrame:
    """Pairs of items with ``threshold <= sim(a, b) (< upper)``.

    ``items``: ``id`` (unique), ``ord`` (whole numbers, or a struct of them; pairs
    are oriented so that ``ord_a < ord_b``), ``value`` (the text) and the block
    columns; rows with a null value or block are left out. The result
    has the block columns, ``id_a``, ``id_b``, ``value_a``, ``value_b`` and
    ``similarity = sim(value_a, value_b)``. With ``both_directions`` it also has
    ``similarity_ba = sim(value_b, value_a)`` and keeps a pair when either
    direction reaches the threshold. ``new`` names a column that tells which items
    are new: only pairs with a new item are looked for.
    """
    block = list(block)
    tiles = _tiles(items, block, new, tile)
    pairs = _compared_tiles(tiles, threshold).checkpoint(eager=True)
    sides = [tiles.select(F.col("tile").alias(x), F.col("rows").alias(f"rows_{x}")) for x in "ab"]
    work = pairs.join(sides[0], "a").join(sides[1], "b").repartition(min(max(pairs.count(), 1), _MOST_TASKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, rows_a, rows_b in zip(*(batch.column(c) for c in ("a", "b", "rows_a", "rows_b"))):
                rows = pa.concat_arrays([rows_a.values] if a == b else [rows_a.values, rows_b.values])
                for first, second, forth, back in _similar(rows, len(rows_a.values), threshold, upper, both_directions):
                    side = lambda c, places: rows.field(c).take(pa.array(places))
                    yield pa.RecordBatch.from_arrays([
                        side("key", first), side("id", first), side("id", second), side("value", first), side("value", second),
                        pa.array(forth), pa.array(back)], list(types))

    types = ("key", "id_a", "id_b", "value_a", "value_b", "similarity", "similarity_ba")
    found = work.select("a", "b", "rows_a", "rows_b").mapInArrow(
        run, "key array<string>, id_a long, id_b long, value_a string, value_b string, similarity double, similarity_ba double")
    keys = [F.col("key")[i].cast(items.schema[c].dataType).alias(c) for i, c in enumerate(block)]
    return found.select(*keys, *[c for c in types if c != "key" and (both_directions or c != "similarity_ba")])


def scored_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """``value_a, value_b, similarity`` of those given pairs of texts that reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            texts = [t.lower() for side in ("value_a", "value_b") for t in batch.column(side).to_pylist()]
            size = np.array([len(t) for t in texts])
            short = TextPairs([t if len(t) < LONG else "" for t in texts])
            i = np.arange(n)
            long = (size[:n] >= LONG) | (size[n:] >= LONG)
            i = i[long | (2 * short.common_subsequences(i, i + n) >= threshold * (size[:n] + size[n:]) - _EPS)]
            found = _ratios(texts, short, i, i + n)
            kept = pa.array(i[found >= threshold])
            yield pa.RecordBatch.from_arrays(
                [batch.column("value_a").take(kept), batch.column("value_b").take(kept), pa.array(found[found >= threshold])], ["value_a", "value_b", "similarity"])

    return pairs.select("value_a", "value_b").mapInArrow(run, "value_a string, value_b string, similarity double")


def brute_force_pairs(values: list[str], threshold: float, upper: float | None = None) -> set[tuple[int, int]]:
    """All index pairs ``i < j`` with ``threshold <= sim(values[i], values[j]) (< upper)``;
    a plain-Python version for tests and small inputs."""
    out = set()
    for i in range(len(values)):
        for j in range(i + 1, len(values)):
            s = sim(values[i], values[j])
            if s >= threshold and (upper is None or s < upper):
                out.add((i, j))
    return out


# Tasks carry these functions with them, so executors need numpy and pyarrow but not this package.
for _name in (__name__, sim.__module__, TextPairs.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_name])

__all__ = ["similar_pairs", "scored_pairs", "brute_force_pairs"]
