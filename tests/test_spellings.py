"""New spellings found day by day, against all pairs compared in Python."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.similarity import sim
from tidemark.operators import spellings
from tidemark.operators.assess import SPELLINGS, strip_legal_suffixes


@pytest.fixture(scope="module")
def events(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/event_records.parquet").select("ord", "category", "location", "company_name", "ingested_at")
    return df.checkpoint(eager=True)


def plain(events):
    rows = sorted(events.withColumn("stripped", strip_legal_suffixes(F.col("company_name"))).collect(), key=lambda r: (r.ingested_at, r.ord))
    out = set()
    for field, (least, _, _) in SPELLINGS.items():
        first = {}
        for r in rows:
            if r[field] is not None:
                first.setdefault(r[field], (r.stripped if field == "company_name" else r[field], r.ingested_at.date()))
        known = list(first.items())
        for j, (spelling, (b, day)) in enumerate(known):
            for k, (a, _) in known[:j]:
                if least <= (s := sim(a, b)) < 1:
                    out.add((field, k, spelling, day, float(Decimal(s).quantize(Decimal("0.001"), ROUND_HALF_UP))))
    return out


def test_days_one_by_one_or_all_at_once(spark, events, tmp_path):
    want = plain(events)
    assert len({w[0] for w in want}) == 3
    read = lambda store: [tuple(r) for r in spellings.new_spellings(spark, store).select("field", "known", "spelling", "day", "similarity").collect()]
    once, daily = str(tmp_path / "once"), str(tmp_path / "daily")
    spellings.add_deliveries(spark, events, once)
    assert sorted(read(once)) == sorted(want)
    days = [r[0] for r in events.select(F.to_date("ingested_at")).distinct().orderBy(F.to_date("ingested_at")).collect()]
    for last in (days[len(days) // 3], days[len(days) // 2], days[-1], days[-1]):
        before = set(read(daily))
        spellings.add_deliveries(spark, events.where(F.to_date("ingested_at") <= F.lit(last)), daily)
        assert before <= set(read(daily))
    assert sorted(read(daily)) == sorted(want)


def test_nothing_delivered(spark, events, tmp_path):
    spellings.add_deliveries(spark, events.where("false"), str(tmp_path))
    assert spellings.new_spellings(spark, str(tmp_path)).count() == 0
