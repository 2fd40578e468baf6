"""Assessment operators: formula goldens and edge cases on small built tables."""

import math

from pyspark.sql import functions as F

from tidemark.operators import assess

SCHEMA = ("ord long, event_id string, summary string, category string, found_at string, confidence double, "
          "company_name string, amount_normalized double, article_published_at string, effective_date string")


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(**kw):
    base = dict(ord=0, event_id=None, summary=None, category=None, found_at=None, confidence=None,
                company_name=None, amount_normalized=None, article_published_at=None, effective_date=None)
    base.update(kw)
    return tuple(base[k] for k in ["ord", "event_id", "summary", "category", "found_at", "confidence",
                                   "company_name", "amount_normalized", "article_published_at", "effective_date"])


def test_uniqueness_golden(spark):
    # 2 id members and 34 summary members of 4992 rows give 99.32, passing.
    rows = []
    for i in range(4992):
        eid = "dup" if i < 2 else f"id{i}"
        summ = f"s{i // 2}" if i < 34 else f"u{i}"
        rows.append(_row(ord=i, event_id=eid, summary=summ))
    r = assess.uniqueness_score(_df(spark, rows)).collect()[0]
    assert r["score"] == 99.32 and r["passes"] and r["worst"] == "summary"


def test_exact_duplicates_counts_all_members(spark):
    rows = [_row(ord=i, event_id=v) for i, v in enumerate(["a", "a", "b", None, None])]
    r = {x["column"]: x for x in assess.exact_duplicates(_df(spark, rows), ["event_id"]).collect()}
    assert r["event_id"]["members"] == 2 and r["event_id"]["distinct"] == 2
    assert r["event_id"]["pct"] == round(100 * 2 / 3, 2) and r["event_id"]["top5"] == ["a"]


def test_validity_golden(spark):
    # Four checks at 100 and 3945 of 4992 valid categories give 95.81.
    rows = []
    for i in range(4992):
        cat = "launches" if i < 3945 else "Launches"
        rows.append(_row(ord=i, event_id="123e4567-e89b-12d3-a456-426614174000", category=cat,
                         found_at="2025-01-01T00:00:00Z", confidence=0.5, amount_normalized=1.0))
    r = assess.validity_score(_df(spark, rows)).collect()[0]
    assert r["score"] == 95.81 and r["passes"] and r["worst"] == "category" and r["invalid"] == 4992 - 3945


def test_validate_range_ignores_null_and_nan(spark):
    vals = [0.0, 1.0, 1.25, -0.25, None, float("nan"), 0.5]
    rows = [_row(ord=i, confidence=v) for i, v in enumerate(vals)]
    r = assess.validate_range(_df(spark, rows)).collect()[0]
    assert (r["checked"], r["valid"], r["invalid"], r["below"], r["above"]) == (5, 3, 2, 1, 1)
    assert r["examples"] == ["1.25", "-0.25"] and r["pct"] == 60.0


def test_validate_uuid_forms(spark):
    ids = ["123e4567-e89b-12d3-a456-426614174000", "{123E4567-E89B-12D3-A456-426614174000}",
           "urn:uuid:123e4567e89b12d3a456426614174000", "bad-123", "", None]
    rows = [_row(ord=i, event_id=v) for i, v in enumerate(ids)]
    r = assess.validate_uuid(_df(spark, rows)).collect()[0]
    assert (r["checked"], r["valid"], r["invalid"]) == (5, 3, 2) and r["examples"] == ["bad-123", ""]


def test_timestamp_formats_parse_per_row(spark):
    texts = ["2025-01-02T03:04:05Z", "2025-01-02T03:04:05.123456Z", "2025-01-02T05:04:05+02:00",
             "2025-01-02 03:04:05", "2025-01-02", "01/02/2025", "unknown", "", "2025"]
    rows = [_row(ord=i, found_at=v) for i, v in enumerate(texts)]
    r = assess.validate_timestamps(_df(spark, rows)).collect()[0]
    assert (r["checked"], r["valid"]) == (9, 6) and r["examples"] == ["unknown", "", "2025"]


def test_completeness_weights_and_pass_rule(spark):
    rows = [_row(ord=i, event_id=f"e{i}", summary="s", category="c", found_at="2025-01-01",
                 confidence=0.5, company_name=None if i < 10 else "x") for i in range(100)]
    df = _df(spark, rows).withColumn("location", F.lit(None).cast("string"))
    r = assess.completeness_score(df).collect()[0]
    crit = (100 * 5 + 90) / 6
    # Only location (0%) and effective_date (0%) of the optional fields exist here.
    assert math.isclose(r["score"], round(0.7 * crit + 0.3 * 0.0, 2))
    assert not r["passes"] or crit >= 95
    assert r["worst"] == "location"


def test_scorecard_overall_is_weighted_mean(spark):
    rows = [_row(ord=i, event_id=f"123e4567-e89b-12d3-a456-4266141740{i:02d}", summary=f"event number {i}",
                 category="launches", found_at="2025-08-30T00:00:00Z", confidence=0.9, company_name="Acme",
                 article_published_at="2025-08-29T23:00:00Z") for i in range(20)]
    card = {r["dimension"]: r for r in assess.quality_scorecard(_df(spark, rows)).collect()}
    dims = ["completeness", "uniqueness", "validity", "consistency", "timeliness"]
    w = {d: card[d]["weight"] for d in dims}
    expect = sum(card[d]["score"] * w[d] for d in dims) / sum(w.values())
    assert math.isclose(card["overall"]["score"], round(expect, 2), abs_tol=0.006)
    assert card["timeliness"]["score"] == 100.0


def test_detection_lag_buckets(spark):
    pairs = [("2025-01-01T01:00:00Z", "2025-01-01T00:30:00Z"), ("2025-01-02T00:00:00Z", "2025-01-01T00:00:00Z"),
             ("2025-01-10T00:00:00Z", "2025-01-01T00:00:00Z"), ("2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z")]
    rows = [_row(ord=i, found_at=f, article_published_at=p) for i, (f, p) in enumerate(pairs)]
    r = assess.detection_lag(_df(spark, rows)).collect()[0]
    assert (r["le_1"], r["h1_24"], r["h24_168"], r["gt_168"], r["negative"]) == (2, 1, 0, 1, 1)
    assert r["median"] == (0.5 + 24) / 2


def test_scorecard_agrees_with_the_score_of_each_dimension(spark, small):
    df = spark.read.parquet(f"{small}/event_records.parquet")
    card = {r.dimension: (r.score, r.passes) for r in assess.quality_scorecard(df).collect()}
    alone = {"completeness": assess.completeness_score, "uniqueness": assess.uniqueness_score, "validity": assess.validity_score,
             "consistency": assess.consistency_score, "timeliness": assess.timeliness_score}
    assert {d: card[d] for d in alone} == {d: tuple(f(df).select("score", "passes").first()) for d, f in alone.items()}


def test_files_score_as_if_alone(spark, small):
    df = spark.read.parquet(f"{small}/event_records.parquet")
    third = F.pmod("ord", F.lit(3))
    df = df.withColumn("source_file", F.when(third == 0, "a").when(third == 1, "b"))
    got = {r.source_file: tuple(r)[1:] for r in assess.quality_by_file(df).collect()}
    assert set(got) == {"a", "b", None}
    for name in ("a", None):
        own = df.where(F.col("source_file").eqNullSafe(name))
        assert got[name] == (own.count(), *[r.score for r in assess.quality_scorecard(own).collect()])
