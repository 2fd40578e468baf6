"""Event versions against a plain replay, and merges that leave other data alone."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tidemark.operators import history
from tidemark.sources.buckets import BucketedTable

SCHEMA = "ord long, event_id string, summary string, confidence double, version string, source_file string, ingested_at timestamp"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(6)
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    ids = [f"e{k}" for k in range(25)] + ["hot"] * 12 + ["", None]
    return [(i, r.choice(ids), r.choice(["a", "A", None]), r.choice([0.5, 0.0, -0.0, float("nan"), None]), "x", f"f{i}",
             start + timedelta(hours=r.randrange(24 * 6))) for i in range(600)]


def plain(rows):
    found = {}
    for row in sorted(rows, key=lambda x: (x[-1], x[0])):
        if not row[1]:
            continue
        known = found.setdefault(row[1], [])
        text = lambda v: "NaN" if v != v else v
        says = (row[2], text(row[3]))
        if known and known[-1]["says"] == says:
            known[-1]["n"] += 1
        else:
            known.append({"says": says, "from": row[-1], "n": 1})
    return {(e, k + 1, v["from"].replace(tzinfo=None), versions[k + 1]["from"].replace(tzinfo=None) if k + 1 < len(versions) else None, v["n"], v["says"][0])
            for e, versions in found.items() for k, v in enumerate(versions)}


def read(table):
    return {tuple(r) for r in table.read().selectExpr("event_id", "version", "valid_from", "valid_to", "deliveries", "event.summary").collect()}


def files(folder):
    return {str(p) for p in Path(folder).rglob("part-*")}


def test_days_one_by_one_or_all_at_once(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, SCHEMA)
    once = BucketedTable(spark, str(tmp_path / "once"), "event_id", buckets=4)
    history.apply_deliveries(once, df)
    assert read(once) == plain(rows)
    days = BucketedTable(spark, str(tmp_path / "days"), "event_id", buckets=4)
    for day in ("2025-03-02", "2025-03-03", "2025-03-05", "2025-03-09"):
        history.apply_deliveries(days, df.where(f"ingested_at < '{day}'"))
    assert read(days) == plain(rows)
    before = files(tmp_path)
    assert history.apply_deliveries(days, df) == [] and files(tmp_path) == before


def test_a_merge_touches_only_its_buckets_and_a_stopped_one_nothing(spark, rows, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "event_id", buckets=16)
    history.apply_deliveries(table, spark.createDataFrame(rows, SCHEMA))
    before, data = read(table), files(tmp_path / "data")
    late = spark.createDataFrame([(9000, "e1", "late", 0.1, "x", "f", datetime(2025, 4, 1, tzinfo=timezone.utc))], SCHEMA)

    def stops(held, batch):
        history.add_versions(held, batch).write.parquet(f"{table.path}/data/table_version=halfway/table_bucket=0")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.merge(late, stops)
    assert read(table) == before
    assert len(history.apply_deliveries(table, late)) == 1
    assert data <= files(tmp_path / "data") and {r for r in before if r[0] != "e1"} == {r for r in read(table) if r[0] != "e1"}
    assert [r[5] for r in read(table) if r[0] == "e1" and r[3] is None] == ["late"]
