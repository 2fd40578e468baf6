"""The whole cleaning run against a plain one, row by row."""

import math
import statistics
from collections import defaultdict

import pytest

from tidemark.functions.similarity import sim
from tidemark.operators import clean


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table(request, spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/{request.param}/event_records.parquet").dropDuplicates(["ord"]).checkpoint(eager=True)
    return df, sorted((r.asDict() for r in df.collect()), key=lambda r: r["ord"])


@pytest.fixture(scope="module")
def cleaned(table):
    return clean.clean_events_audited(table[0]).checkpoint(eager=True)


def known(x):
    return x is not None and not math.isnan(x)


def first_of_each(rows, *columns):
    found = {}
    for r in rows:
        found.setdefault(tuple(r[c] for c in columns), r)
    return list(found.values())


def without_similar(rows):
    by_company, losers = defaultdict(list), set()
    for r in rows:
        if r["company_name"] is not None and r["summary"] is not None:
            by_company[r["company_name"]].append(r)
    for group in by_company.values():
        for j, later in enumerate(group):
            for earlier in group[:j]:
                if sim(earlier["summary"], later["summary"]) >= 0.9:
                    a, b = earlier["confidence"], later["confidence"]
                    losers.add((later if known(a) and known(b) and a >= b else earlier)["ord"])
    return [r for r in rows if r["ord"] not in losers]


def kept(rows):
    return first_of_each(without_similar(first_of_each(rows, "event_id")), "company_name", "category", "effective_date")


def test_rows_and_values_of_a_cleaned_table(table, cleaned):
    left = kept(table[1])
    got = {r.ord: r for r in cleaned.collect()}
    assert got.keys() == {r["ord"] for r in left if r["event_id"] is not None or r["summary"] is not None}
    clamped = {r["ord"]: min(max(r["confidence"], 0.0), 1.0) if known(r["confidence"]) else None for r in left}
    median = statistics.median(c for c in clamped.values() if c is not None)
    for r in left:
        if r["ord"] not in got:
            continue
        out = got[r["ord"]]
        assert math.isclose(out.confidence, median if clamped[r["ord"]] is None else clamped[r["ord"]])
        assert (out.location_raw, out.amount_raw, out.summary) == (r["location"], r["amount"], r["summary"])
        assert (out.location is None) == (r["location"] is None) and (out.category is not None or r["category"] is None)
        assert out.amount_normalized == (r["amount_normalized"] if known(r["amount_normalized"]) and r["amount_normalized"] >= 0 else None)
        assert out.effective_date is not None or out.found_at is None
        assert out.was_cleaned and 0 <= out.data_quality_score <= 100


def test_files_cleaned_alone(table):
    df, rows = table
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["source_file"]].append(r)
    got = clean.clean_by_file(df).collect()
    cleaned = [r for group in by_file.values() for r in kept(group) if r["event_id"] is not None or r["summary"] is not None]
    # Ids are repaired before files are compared, so the first row of each repaired id is kept.
    repaired = {r.ord: r.event_id for r in clean.repair_ids(df).select("ord", "event_id").collect()}
    first = {}
    for r in sorted(cleaned, key=lambda r: r["ord"]):
        first.setdefault(repaired[r["ord"]], r["ord"])
    assert {r.ord for r in got} == set(first.values()) and len(got) == len(first)


def test_statistics_add_up(table, cleaned):
    df, rows = table
    (stats,) = clean.cleaning_stats(df, cleaned).collect()
    assert (stats.rows_in, stats.rows_out) == (len(rows), cleaned.count()) and stats.removed == stats.rows_in - stats.rows_out
    (checks,) = clean.cleaning_effectiveness(cleaned).collect()
    assert checks.conf_in_range and checks.score >= 50
