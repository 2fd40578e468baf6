"""Live figures equal a count over the latest rows, after late, replaced and repeated batches."""

import random
from datetime import datetime, timedelta, timezone

from tidemark.operators.live import LiveFigures

SCHEMA = "ord long, event_id string, category string, location string, confidence double, ingested_at timestamp"


def plain(rows):
    latest = {}
    for r in sorted(rows, key=lambda x: (x[5], x[0])):
        latest[r[1] or ("row", r[0])] = r
    out = {}
    for r in latest.values():
        for name, value in (("category", r[2]), ("location", r[3])):
            out.setdefault((name, value), []).append(r)
    known = lambda rs: [r[4] for r in rs if r[4] is not None and r[4] == r[4]]
    return {k: (len(rs), round(sum(known(rs)) / len(known(rs)), 9) if known(rs) else None, max(r[5] for r in rs).replace(tzinfo=None)) for k, rs in out.items()}


def test_batches_correct_the_figures(spark, tmp_path):
    r = random.Random(12)
    start = datetime(2025, 5, 1, tzinfo=timezone.utc)
    rows = [(i, r.choice([None, "", *[f"e{k}" for k in range(60)]]), r.choice(["a", "A", None]), r.choice(["x", "y", None]),
             r.choice([0.25, 0.5, 1.25, None, float("nan")]), start + timedelta(minutes=r.randrange(2000))) for i in range(400)]
    figures = LiveFigures(spark, str(tmp_path), buckets=4)
    assert figures.read() is None
    df = lambda part: spark.createDataFrame(part, SCHEMA)
    seen = []
    for part in (rows[:150], rows[150:152], rows[100:300], [], rows[300:], rows[:150]):  # late, repeated and empty ones too
        figures.add(df(part))
        seen = list(dict.fromkeys(seen + part))
        got = {(x.dimension, x.value): (x.events, None if x.mean_confidence is None else round(x.mean_confidence, 9), x.newest) for x in figures.read().collect()}
        assert got == plain(seen)
