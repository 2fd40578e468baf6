"""Learned categories: exact counts, held-out accuracy, and independence of a row's own category."""

import random
import re
from collections import Counter
from math import log

from pyspark.sql import functions as F

from tidemark.functions import rules
from tidemark.operators import clean, learn

SCHEMA = "ord long, summary string, category string"


def plain(train, texts):
    """The same classifier with dictionaries."""
    def terms(text):
        w = re.findall(r"[^\W_]+", text.lower())
        return set(w) | {f"{a} {b}" for a, b in zip(w, w[1:])}
    cats = rules.STANDARD_CATEGORIES
    n, total = {c: Counter() for c in cats}, Counter(c for _, c in train)
    for text, c in train:
        n[c].update(terms(text))
    known = set().union(*n.values())
    size = {c: sum(n[c].values()) + 0.1 * len(known) for c in cats}
    weight = lambda t, c: round(log((n[c][t] + 0.1) / size[c]) * 1e6)
    start = {c: round(log((total[c] + 1) / (len(train) + len(cats))) * 1e6) for c in cats}
    return [max(cats, key=lambda c: (start[c] + sum(weight(t, c) for t in terms(x) & known), -cats.index(c))) for x in texts]


def rows():
    r = random.Random(8)
    verbs = dict(zip(rules.STANDARD_CATEGORIES, "wins named opens raises hires says joins buys grows builds".split()))
    out = []
    for i in range(400):
        c = r.choice(rules.STANDARD_CATEGORIES)
        text = f"Firm{r.randrange(30)} {verbs[c] if r.random() < 0.9 else 'does'} {r.choice(['a prize', 'new Büros', 'a rival', 'more'])}."
        out.append((i, text, r.choice([c, c, c, None, "LAUNCHES"])))
    return out + [(900, None, "hires"), (905, None, None), (910, "", "hires"), (911, "", None), (912, "?!", None)]


def test_predictions_equal_the_plain_classifier(spark):
    data = rows()
    got = {r.ord: r for r in learn.learned_categories(spark.createDataFrame(data, SCHEMA)).collect()}
    known = lambda c: c in rules.STANDARD_CATEGORIES
    train = [(t, c) for i, t, c in data if t is not None and known(c) and i % 5]
    asked = [(i, t, c) for i, t, c in data if t is not None and (c is None or known(c) and i % 5 == 0)]
    assert {i: r.predicted for i, r in got.items()} == dict(zip((i for i, _, _ in asked), plain(train, [t for _, t, _ in asked])))
    assert all((r.role, r.category) == (("fill", None) if c is None else ("test", c)) for i, _, c in asked for r in [got[i]])


def test_own_category_has_no_influence_and_filling_changes_only_nulls(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA)
    other = spark.createDataFrame([(i, t, "hires" if i % 5 == 0 and c in rules.STANDARD_CATEGORIES else c) for i, t, c in data], SCHEMA)
    found = [{r.ord: r.predicted for r in learn.learned_categories(x).collect()} for x in (df, other)]
    assert found[0] == found[1]
    filled = {r.ord: r.category for r in learn.fill_categories(df, learn.learn_categories(df)).collect()}
    assert len(filled) == len(data) and all(filled[i] == c if c or t is None else filled[i] in rules.STANDARD_CATEGORIES for i, t, c in data)
    nothing = learn.learned_categories(df.where("category IS NULL"))
    assert {r.predicted for r in nothing.collect()} == {rules.STANDARD_CATEGORIES[0]}


def test_held_out_categories_are_mostly_right(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.01/event_records.parquet")
    test = learn.learned_categories(events).where("role = 'test'").join(events.select("ord", "summary"), "ord")
    by_keywords = F.coalesce(clean.infer_category_expr(F.col("summary")) == F.col("category"), F.lit(False))
    learned, keywords = test.agg(F.avg((F.col("predicted") == F.col("category")).cast("int")), F.avg(by_keywords.cast("int"))).first()
    assert learned >= 0.9 and learned > keywords
