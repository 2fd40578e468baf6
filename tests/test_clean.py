"""Cleaning steps on small built tables, including the documented edge cases."""

from pyspark.sql import functions as F

from tidemark.operators import clean


def test_dedup_similar_chain(spark):
    # A~B and B~C but A not~C, confidences 0.9, 0.8, 0.7: only A survives.
    a = "abcdefghijklmnopqrst"
    b = "abcdefghijklmnopqrXY"
    c = "abcdefghijklmnopVWXY"
    rows = [(1, "Acme", a, 0.9), (2, "Acme", b, 0.8), (3, "Acme", c, 0.7)]
    df = spark.createDataFrame(rows, "ord long, company_name string, summary string, confidence double")
    from tidemark.functions.similarity import sim
    assert sim(a, b) >= 0.9 and sim(b, c) >= 0.9 and sim(a, c) < 0.9
    assert [r["ord"] for r in clean.dedup_similar(df).collect()] == [1]


def test_dedup_similar_missing_confidence_drops_earlier(spark):
    rows = [(1, "Acme", "Acme hires a new chief executive", None),
            (2, "Acme", "Acme hires a new chief executive!", 0.5),
            (3, None, "Acme hires a new chief executive", 0.1)]
    df = spark.createDataFrame(rows, "ord long, company_name string, summary string, confidence double")
    assert sorted(r["ord"] for r in clean.dedup_similar(df).collect()) == [2, 3]


def test_dedup_by_key_keeps_first_and_one_null(spark):
    rows = [(3, "a"), (1, "a"), (2, None), (4, None), (5, "A")]
    df = spark.createDataFrame(rows, "ord long, event_id string")
    assert sorted(r["ord"] for r in clean.dedup_by_key(df).collect()) == [1, 2, 5]


def test_repairs(spark):
    rows = [(1, -0.25, "$2M", -5.0), (2, 1.25, "-5", float("nan")), (3, None, "0", 3.0), (4, 0.5, "2.5e3", None)]
    df = spark.createDataFrame(rows, "ord long, confidence double, amount string, amount_normalized double")
    conf = {r["ord"]: (r["confidence"], r["audit_confidence_changed"]) for r in clean.repair_confidence(df).collect()}
    assert conf == {1: (0.0, True), 2: (1.0, True), 3: (None, False), 4: (0.5, False)}
    amt = {r["ord"]: (r["amount"], r["amount_normalized"], r["audit_amounts_nulled"])
           for r in clean.repair_amounts(df).collect()}
    assert amt == {1: (None, None, 2), 2: (None, None, 1), 3: (0.0, 3.0, 0), 4: (2500.0, None, 0)}


def test_infer_categories_ties_go_to_first_listed(spark):
    rows = [(1, "Acme wins funding", None), (2, "Nothing here", None), (3, "Acme wins", "hires")]
    df = spark.createDataFrame(rows, "ord long, summary string, category string")
    got = {r["ord"]: r["category"] for r in clean.infer_categories(df).collect()}
    assert got == {1: "receives_award", 2: None, 3: "hires"}


def test_row_quality_score(spark):
    rows = [(1, None, None, None, None, 0.5), (2, "x", 1.0, "2025-01-01", "{}", None)]
    df = spark.createDataFrame(
        rows, "ord long, location string, amount_normalized double, effective_date string, contact string, "
              "confidence double")
    got = {r["ord"]: r["data_quality_score"] for r in clean.row_quality_score(df).collect()}
    assert got == {1: 45.0, 2: 100.0}


def test_cluster_locations_not_transitive(spark):
    rows = [(1, "aaaaaaaaaa"), (2, "aaaaaaaaab"), (3, "aaaaaaaabb"), (4, "aaaaaaaabb")]
    df = spark.createDataFrame(rows, "ord long, location string")
    m = {r["location"]: r["canonical"] for r in clean.location_clusters(df).collect()}
    assert m["aaaaaaaaaa"] == m["aaaaaaaaab"] == "aaaaaaaaaa"
    assert m["aaaaaaaabb"] == "aaaaaaaabb"


def test_normalize_categories(spark):
    rows = [(1, " Unveils "), (2, "aquires"), (3, "LAUNCHES"), (4, "goes_public"), (5, None)]
    df = spark.createDataFrame(rows, "ord long, category string")
    m = {r["category"]: r["normalized"] for r in clean.category_mapping(df).collect()}
    assert m == {" Unveils ": "launches", "aquires": "acquires", "LAUNCHES": "launches", "goes_public": "goes_public"}


def test_location_rewrites_keep_tokens_whole(spark):
    rows = [(1, "St. Louis"), (2, "sf,  CA"), (3, "U.S."), (4, "Great Britain"), (5, "La Paz")]
    df = spark.createDataFrame(rows, "ord long, location string")
    got = {r["ord"]: r["location"] for r in clean.standardize_locations(df).collect()}
    assert got[1] == "Saint Louis" and got[3] == "United States" and got[4] == "United Kingdom"
    assert got[5] == "La Paz" and got[2] == "Sf, California"


def test_drop_unusable(spark):
    rows = [(1, None, None), (2, None, "x"), (3, "", None), (4, "e", "s")]
    df = spark.createDataFrame(rows, "ord long, event_id string, summary string")
    assert sorted(r["ord"] for r in clean.drop_unusable(df).collect()) == [2, 3, 4]


def test_impute_median_interpolates(spark):
    rows = [(1, 0.2), (2, 0.4), (3, None), (4, 0.9), (5, 0.5)]
    df = spark.createDataFrame(rows, "ord long, confidence double")
    got = {r["ord"]: r["confidence"] for r in clean.impute_median(df).collect()}
    assert abs(got[3] - 0.45) < 1e-12
    none = spark.createDataFrame([(1, None)], "ord long, confidence double")
    assert clean.impute_median(none).select(F.col("confidence")).collect()[0][0] is None


def test_similar_events_are_searched_once(spark):
    rows = [(1, "Acme", "Acme launches app", 0.9), (2, "Acme", "Acme launches apps", 0.8), (3, "Acme", "Acme hires a lead", 0.7)]
    events = spark.createDataFrame(rows, "ord long, company_name string, summary string, confidence double")
    left = clean.dedup_similar(events)
    assert sorted(r["ord"] for r in left.collect()) == [1, 3]
    # Later steps read the result several times, so the search for pairs must not be part of its plan.
    assert "MapInArrow" not in left._jdf.queryExecution().toString()
