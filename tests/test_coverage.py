"""Assessments around each event's arrival, against a plain search."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tidemark.operators import coverage

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def plain(events, runs):
    dated = [r for r in runs if r[1] is not None]
    out = set()
    for ord_, at in events:
        before = max(((d, i, s) for i, d, s in dated if d <= at), key=lambda x: x[:2], default=(None, None, None))
        after = min(((d, i) for i, d, _ in dated if d > at), default=(None, None))
        out.add((ord_, before[1], before[2], after[1], after[0] and (after[0] - at) / timedelta(hours=1)))
    return out


@pytest.mark.parametrize("days,runs", [(60, 40), (1, 40), (60, 1), (3, 0)])
def test_coverage_equals_a_plain_search(spark, days, runs):
    r = random.Random(days)
    history = [(i, r.choice([None, *[START + timedelta(hours=r.randrange(-100, 24 * 50))] * 9]), r.choice([None, Decimal("81.25")])) for i in range(runs)]
    history += [(100 + i, d, Decimal("7.00")) for i, d, _ in history[:5]]  # ties
    events = [(i, START + timedelta(hours=r.randrange(24 * days))) for i in range(500)] + [(900 + i, d) for i, d, _ in history if d]
    df = spark.createDataFrame(events, "ord long, ingested_at timestamp")
    found = coverage.assessment_coverage(df, spark.createDataFrame(history, "run_id long, assessment_date timestamp, overall_score decimal(5,2)")).collect()
    assert len(found) == len(events) and {tuple(x) for x in found} == plain(events, history)


def test_no_events(spark):
    runs = spark.createDataFrame([(1, START, None)], "run_id long, assessment_date timestamp, overall_score decimal(5,2)")
    assert coverage.assessment_coverage(spark.createDataFrame([], "ord long, ingested_at timestamp"), runs).count() == 0
