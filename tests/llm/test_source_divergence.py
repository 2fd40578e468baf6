"""The divergence of sources against a plain version in exact integers, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import source_divergence


def plain(rows, top):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        key = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add(key)
        counts[key].update(words)
        in_docs[key[0]].update(set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = {t for t, n in in_docs[lang].items() if n >= 3}
        sources = [s for l, s in groups if l == lang]
        prices = {}
        for s in [*sources, None]:
            n = {t: sum(counts[lang, x][t] for x in (sources if s is None else [s])) for t in kept}
            prices[s] = {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        value = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(value(prices[s][t], prices[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-value(p, prices[None][t]), t.encode()) for t, p in prices[s].items() if counts[lang, s][t] and p > prices[None][t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(sorted(found))}
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "é", "zu", "Öl", "中") for b in "klmnopqrst"]
    found = [(" ".join(r.choices(words, [1 / (k + 1) for k in range(50)], k=r.randrange(60))), r.choice(["en", "fr", None]), f"s{min(r.randrange(14), 7)}")
             for _ in range(300)]
    # Repeated rows, nulls, a source without terms, a language of one source, and a very long text.
    return found + found[:20] + [(None, "en", "silent"), ("12 34", "fr", None), ("lone word", "de", "s1"), ("long texts repeat " * 40_000, "en", "s1")]


@pytest.mark.parametrize("block", [32, 3])
def test_divergence_is_exact(spark, rows, block):
    df = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string")
    got = [tuple(r) for r in source_divergence.source_divergence(df, top_terms=7, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 7)


def test_no_rows_and_no_terms(spark):
    schema = "text string, lang string, source string"
    assert source_divergence.source_divergence(spark.createDataFrame([], schema)).count() == 0
    two = source_divergence.source_divergence(spark.createDataFrame([(None, "en", "a"), ("", "en", "b")], schema)).collect()
    assert sorted(tuple(r) for r in two) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_tiles_sum_to_the_whole():
    r = np.random.default_rng(1)
    left, right = r.integers(1, 10**8, (300, 4)), r.integers(1, 50, (300, 3))
    want = [[sum((int(p) - int(q)) ** 2 // int(q) for p, q in zip(left[:, i], right[:, j])) for j in range(3)] for i in range(4)]
    assert source_divergence.summed_divergence(left, right, columns=40).tolist() == want
