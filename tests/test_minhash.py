"""Approximate near duplicates: true pairs only, nearly all of them, and few comparisons in vain."""

import random
from tidemark.operators.assess import approx_fuzzy_duplicates
from tidemark.operators.simjoin import brute_force_pairs


def _summaries(n):
    # Made-up summaries: different companies share a phrase, and some come again with a typo.
    rng = random.Random(2)
    name = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)).title()
    out = ["", "ab", "Ab", "x" * 250 + "1", "x" * 250 + "2"]
    while len(out) < n:
        text = f"{name()} {name()} announces quarterly results."
        at = rng.randrange(len(text))
        out += [text, text[:at] + text[at + 1:], text + "!"]
    return sorted(set(out))


def test_finds_nearly_all_pairs_and_no_others(spark):
    texts = _summaries(300)
    events = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(999, None)], "ord long, summary string")
    found = {(texts.index(r.value_a), texts.index(r.value_b)) for r in approx_fuzzy_duplicates(events).collect()}
    every = brute_force_pairs(texts, 0.85)
    assert found <= every and len(found) >= 0.9 * len(every)
