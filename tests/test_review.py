"""Amount texts, company master rows, daily alerts and warehouse checks on rows made up for the tests."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators import assess, daily, enrich, verify
from tidemark.operators.simjoin import brute_force_pairs


def test_amount_texts(spark):
    cases = {
        "-€1.2bn": (-1.2e9, "EUR"), "3.5 million dollars": (3.5e6, "USD"), "1,250": (1250.0, "USD"), " £ 2.3 M ": (2.3e6, "GBP"),
        "7e-05": (7e-05, "USD"), "usd 5k": (5000.0, "USD"), "2euros": (2.0, "EUR"), "$3 pounds": (3.0, "USD"), "0": (0.0, "USD"),
        "undisclosed": (None, None), "$": (None, None), "2M to 3M": (None, None), "1e999": (None, None), "": (None, None),
        "1,,2": (None, None), "NaN": (None, None), "1e300 billion": (None, None), "1," * 50_000 + "1": (None, None), None: None,
    }
    df = spark.createDataFrame(list(enumerate(cases)), "ord long, amount string")
    got = {r.ord: (r.value, r.currency) for r in enrich.recover_amounts(df).collect()}
    assert got == {i: want for i, want in enumerate(cases.values()) if want}


def test_company_master(spark):
    at = lambda d: datetime(2025, 1, d, tzinfo=timezone.utc)
    rows = [(0, "c1", "Acme", None, "A", at(3)), (1, "c1", "ACME", "a.com", "B", at(1)), (2, "c1", "ACME", None, None, at(2)),
            (3, "c1", None, None, None, at(5)), (4, "c2", None, None, None, at(1)), (5, None, "Nobody", None, None, at(1))]
    df = spark.createDataFrame(rows, "ord long, company_id string, company_name string, company_domain string, company_ticker string, ingested_at timestamp")
    known = spark.createDataFrame([("c2",), ("c2",), (None,)], "company_id string")
    a, b = enrich.company_master(df, known).orderBy("company_id").collect()
    assert (a.name, a.domain, a.ticker, a.events, a.spellings, a.in_warehouse) == ("ACME", "a.com", "A", 4, 2, False)
    assert (a.first_seen.day, a.last_seen.day) == (1, 5)
    assert (b.name, b.domain, b.events, b.spellings, b.in_warehouse) == (None, None, 1, 0, True)


def test_days_score_as_if_alone(spark, small):
    df = spark.read.parquet(f"{small}/event_records.parquet")
    day = F.pmod("ord", F.lit(3)) + 1
    df = df.withColumn("ingested_at", F.make_timestamp(F.lit(2025), F.lit(1), day, F.lit(23), F.lit(59), F.lit(0), F.lit("UTC")))
    df = df.withColumn("confidence", F.when(day == 2, F.lit(float("nan"))).when(day == 3, F.lit(0.2)).otherwise(F.lit(0.5)))
    df = df.withColumn("summary", F.when(day != 3, F.col("summary")))
    got = daily.daily_feed_alerts(df).orderBy("day").collect()
    assert [r.day.day for r in got] == [1, 2, 3]
    for r in got:
        own = df.where(day == r.day.day)
        assert r.rows == own.count() and r.completeness == assess.completeness_score(own).first().score
        assert r.duplicate_rate == pytest.approx(assess.uniqueness_score(own).first().rate)
    assert [r.mean_confidence for r in got] == [pytest.approx(0.5), None, pytest.approx(0.2)]
    assert [r.completeness_alert for r in got] == [False, got[0].completeness - got[1].completeness > 5, got[1].completeness - got[2].completeness > 5]
    assert not any(r.confidence_alert for r in got)
    later = daily.daily_feed_alerts(df.where(day != 2)).orderBy("day").collect()
    assert [r.confidence_alert for r in later] == [False, True]


def test_warehouse_checks(spark):
    tables = {
        "dw_events": spark.sql("SELECT * FROM VALUES ('e1', 0.5, 1), ('e2', 1.5, -1), ('e3', NULL, NULL) t(event_id, confidence, detection_lag_days)"),
        "dw_companies": spark.sql("SELECT 'c1' AS company_id"),
        "dw_event_companies": spark.sql("""SELECT * FROM VALUES ('e1', 'c1', 'p'), ('e1', 'c1', 'p'), ('e1', 'c1', 'p'), ('e1', 'c1', NULL),
            ('e1', 'c1', NULL), ('E1', 'c1', 'p'), ('e9', 'c9', 'p') t(event_id, company_id, relationship_type)"""),
        "dw_assessments": spark.sql("SELECT 1L AS run_id"),
        "dw_quality_metrics": spark.sql("SELECT * FROM VALUES (1L, true), (2L, NULL) t(assessment_id, is_passing)"),
        "dw_cleaning_ops": spark.sql("SELECT * FROM VALUES (1L), (NULL) t(assessment_id)"),
    }
    got = {(r.table_name, r.check): (r.rows, r.violations, r.passes) for r in verify.check_summary(tables, verify.broken_rows(tables)).collect()}
    assert got == {
        ("dw_events", "confidence_range"): (3, 1, False), ("dw_events", "negative_lag"): (3, 1, False),
        ("dw_event_companies", "unknown_event"): (7, 2, False), ("dw_event_companies", "unknown_company"): (7, 1, False),
        ("dw_event_companies", "repeated_link"): (7, 2, False), ("dw_quality_metrics", "unknown_run"): (2, 1, False),
        ("dw_cleaning_ops", "unknown_run"): (2, 0, True)}
    tables["dw_assessments"] = tables["dw_assessments"].where("false")
    columns = {(r.table_name, r.column): tuple(r)[2:] for r in verify.data_dictionary(tables).collect()}
    assert columns["dw_event_companies", "relationship_type"] == (7, 2, 1, None, None, None)
    assert columns["dw_quality_metrics", "is_passing"] == (2, 1, 1, 1, 0, 50.0)
    assert columns["dw_assessments", "run_id"] == (0, 0, 0, None, None, None)


def test_near_duplicates_stay_within_their_company(spark):
    texts = ["Acme hires a new chief", "Acme hires a new chef", "ACME hires a new chief", "Beta opens an office", "", "Acme hired a new chief"]
    rows = [(i + 10 * k, c, t) for k, c in enumerate(["a", "b", None]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "ord long, company_name string, summary string")
    got = {(r.company_name, r.value_a, r.value_b) for r in assess.fuzzy_duplicates(df, within=["company_name"]).collect()}
    assert got == {(c, texts[i], texts[j]) for c in "ab" for i, j in brute_force_pairs(texts, 0.85)}
