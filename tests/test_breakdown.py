"""Every level of the breakdown equals a plain count of its own."""

import itertools
from collections import defaultdict

import pytest

from tidemark.functions.expressions import parse_event_time, utc_date
from tidemark.operators import profile


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_each_level_is_its_own_count(spark, data_dir, table):
    df = spark.read.parquet(f"{data_dir}/{table}/event_records.parquet")
    rows = df.select("category", "location", utc_date(parse_event_time("found_at")).alias("day"), "company_id", "confidence").collect()
    want = {}
    for by in itertools.product([True, False], repeat=3):
        groups = defaultdict(list)
        for r in rows:
            values = r.category, r.location, r.day and r.day.replace(day=1)
            groups[tuple(v if b else None for v, b in zip(values, by))].append(r)
        for key, members in groups.items():
            known = [m.confidence for m in members if m.confidence is not None and m.confidence == m.confidence]
            want[(*by, *key)] = len(members), len({m.company_id for m in members} - {None}), sum(known) / len(known) if known else None
    got = {tuple(r)[:6]: tuple(r)[6:] for r in profile.event_breakdown(df).collect()}
    assert got.keys() == want.keys() and all(g[:2] == want[k][:2] and g[2] == pytest.approx(want[k][2]) for k, g in got.items())
    assert profile.event_breakdown(df.where("false")).count() == 0
