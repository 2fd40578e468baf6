"""The similarity join loses no pair: it equals brute force on awkward inputs."""

import random
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest

from tidemark.functions.similarity import sim
from tidemark.functions.text_pairs import TextPairs
from tidemark.operators.simjoin import (
    _character_counts,
    _compared_tiles,
    _positions,
    _possible_pairs,
    _signatures,
    _tiles,
    brute_force_pairs,
    longest_common_subsequence,
    similar_pairs,
)


def _words(rng, n):
    # Made-up strings for the test: templated phrases with typos, case changes and short values.
    names = ["Acme", "Acme Inc", "ACME", "Acne", "Globex", "Globx", "Initech", "Umbrella", "Umbrela", "a", "ab", "b"]
    phrases = ["launches app", "launches apps", "hires lead", "raises $5M", "raises $6M", ""]
    out = set()
    while len(out) < n:
        s = f"{rng.choice(names)} {rng.choice(phrases)}".strip()
        if rng.random() < 0.2:
            i = rng.randrange(len(s))
            s = s[:i] + rng.choice("xyz") + s[i + 1:]
        out.add(s)
    return sorted(out)


@pytest.mark.parametrize("threshold,upper", [(0.85, None), (0.9, None), (0.8, 1.0), (0.7, 1.0)])
def test_equals_brute_force(spark, threshold, upper):
    values = _words(random.Random(7), 60)
    items = spark.createDataFrame([(i, i, v) for i, v in enumerate(values)], "id long, ord long, value string")
    got = {(r["id_a"], r["id_b"]) for r in similar_pairs(items, threshold, upper=upper).collect()}
    assert got == brute_force_pairs(values, threshold, upper)


def test_blocks_keep_pairs_apart(spark):
    rows = [(0, 0, "k1", "Acme launches app"), (1, 1, "k2", "Acme launches apps"),
            (2, 2, "k1", "Acme launches apps")]
    items = spark.createDataFrame(rows, "id long, ord long, k string, value string")
    got = {(r["id_a"], r["id_b"]) for r in similar_pairs(items, 0.9, block=["k"]).collect()}
    assert got == {(0, 2)}


def test_ratio_is_not_symmetric():
    assert sim("tide", "diet") == 0.25 and sim("diet", "tide") == 0.5


def test_only_pairs_with_a_new_item_and_any_tile_size(spark):
    values = _words(random.Random(11), 60)
    rows = [(i, i, f"k{i % 3}", v, i % 4 == 0) for i, v in enumerate(values)]
    items = spark.createDataFrame(rows, "id long, ord long, k string, value string, fresh boolean")
    every = brute_force_pairs(values, 0.8)
    for tile in (7, 1000):
        got = {(r["id_a"], r["id_b"]) for r in similar_pairs(items, 0.8, new="fresh", tile=tile).collect()}
        assert got == {(i, j) for i, j in every if i % 4 == 0 or j % 4 == 0}
        got = {(r["id_a"], r["id_b"]) for r in similar_pairs(items, 0.8, block=["k"], tile=tile).collect()}
        assert got == {(i, j) for i, j in every if i % 3 == j % 3}


def test_long_and_unusual_texts(spark):
    # Made-up text: over 200 characters, where frequent ones start no block, and characters that change when lower-cased.
    long = " ".join(f"word{i} of the text" for i in range(40))
    values = [long, long.replace("word7", "sword7"), long[:400], "İstanbul Σας", "i̇stanbul σας", "İstanbul Σα", "中文中文", "中文中", "a" * 300, "a" * 290 + "b" * 10]
    items = spark.createDataFrame([(i, i, v) for i, v in enumerate(values)], "id long, ord long, value string")
    assert {(r["id_a"], r["id_b"]) for r in similar_pairs(items, 0.7).collect()} == brute_force_pairs(values, 0.7)


def test_pairs_compared_at_once_equal_those_compared_alone():
    # Made-up strings of few characters, so that blocks of equal size compete; some fill more than one word of 64 bits.
    rng = random.Random(3)
    texts = ["", "é中"] + ["".join(rng.choices("abc d", k=rng.choice([3, 9, 64, 70, 130, 199]))) for _ in range(25)]
    i, j = (x.ravel() for x in np.indices((len(texts), len(texts))))
    pairs = TextPairs(texts)
    blocks = [sum(m.size for m in SequenceMatcher(None, texts[x], texts[y]).get_matching_blocks()) for x, y in zip(i, j)]
    assert pairs.matching_characters(i, j).tolist() == blocks
    alone = [longest_common_subsequence(_positions(texts[x]), len(texts[x]), texts[y]) for x, y in zip(i, j)]
    assert pairs.common_subsequences(i, j).tolist() == alone


@pytest.mark.parametrize("longest", [12, 45, 190])
def test_no_similar_pair_is_ruled_out_by_bits(longest):
    # Made-up strings that differ in a few places, short enough for signatures of one or two words, or too long for them.
    rng = random.Random(longest)
    texts = []
    for _ in range(12):
        text = "".join(rng.choices("abcdefgh aaa", k=rng.randint(longest // 2, longest)))
        texts += [text] + ["".join(c for c in text if rng.random() > 0.08) + rng.choice(["", "x", "ab"]) for _ in range(5)]
    key = pa.array([[]] * len(texts), pa.list_(pa.string()))
    rows = pa.StructArray.from_arrays([key, pa.array([True] * len(texts))], ["key", "new"])
    for cut in (len(texts), 33):
        found = {(int(i), int(j)) for some in _possible_pairs(texts, rows, cut, 0.8, most=50) for i, j in zip(*some)}
        similar = {(i, j) for i, j in brute_force_pairs(texts, 0.8) if cut == len(texts) or i < cut <= j}
        assert similar and similar <= found


def test_signatures_differ_in_no_more_bits_than_characters():
    # Made-up strings in which characters repeat, so that some flip the same bit.
    texts = ["", "a", "aa", "a" * 40, "abcabc", "cab", "é中é"]
    counts = _character_counts(texts)
    bits = np.bitwise_count(_signatures(counts)[:, None] ^ _signatures(counts)[None]).sum(axis=2)
    assert (bits <= np.abs(counts[:, None] - counts[None]).sum(axis=2)).all() and bits[1, 0] == 1 and bits[4, 5] == 3


def test_many_different_characters_take_no_more_memory_and_lose_nothing():
    # Made-up strings of thousands of different characters.
    rng = random.Random(5)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(60)) for _ in range(100)]
    texts += [t[:50] + t[52:] for t in texts]
    i = np.arange(100)
    pairs = TextPairs(texts)
    assert pairs.letters > 2000 and pairs._places.shape[1] == len(texts) * 256
    assert (pairs.common_subsequences(i, i + 100) >= 58).all()


def test_tiles_of_equal_lengths_but_other_characters_are_not_compared(spark):
    # Made-up strings of one length: half of them consist of other letters than the rest.
    rng = random.Random(9)
    values = ["".join(rng.choices(letters, k=20)) for letters in ("ez", "tq") for _ in range(20)]
    items = spark.createDataFrame([(i, i, v) for i, v in enumerate(values)], "id long, ord long, value string")
    tiles = _tiles(items, [], None, 20)
    assert {(r["a"], r["b"]) for r in _compared_tiles(tiles, 0.8).collect()} == {(0, 0), (1, 1)}
