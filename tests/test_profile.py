"""Profiles of the event table against plain Python, on a table with nulls, repeated rows and repeated keys."""

import math
import statistics
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemark.functions.expressions import parse_event_time
from tidemark.operators import profile

AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)
PARTS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=PARTS)
def table(request, spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/{request.param}/event_records.parquet").dropDuplicates(["ord"]).checkpoint(eager=True)
    return df, sorted((r.asDict() for r in df.collect()), key=lambda r: r["ord"])


def rounded(x, places):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def numbers(rows, column):
    return [r[column] for r in rows if r[column] is not None and not math.isnan(r[column])]


def quantile(values, share):
    values, at = sorted(values), (len(values) - 1) * share
    low = values[math.floor(at)]
    return low + (values[math.ceil(at)] - low) * (at - math.floor(at))


def same(a, b):
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-4)


def test_structure_and_columns(table):
    df, rows = table
    structure = {r.column: r for r in profile.profile_structure(df).collect()}
    columns = {r.column: r for r in profile.profile_columns(df).collect()}
    assert structure.keys() == columns.keys() == set(df.columns)
    for c in df.columns:
        values = [v for r in rows if (v := r[c]) is not None and v == v]
        size = None
        if dict(df.dtypes)[c] in ("string", "array<string>"):
            size = sum(len(x.encode()) for v in values for x in ([v] if isinstance(v, str) else v) if x is not None)
        assert (structure[c].rows, structure[c].bytes) == (len(rows), size)
        distinct = len({tuple(v) if isinstance(v, list) else v for v in values})
        assert (columns[c].nulls, columns[c].distinct) == (len(rows) - len(values), distinct)
        assert columns[c].null_pct == rounded(100 * (len(rows) - len(values)) / len(rows), 2)


def test_text(table):
    df, rows = table
    for r in profile.profile_text(df).collect():
        values = [x[r.column] for x in rows if x[r.column] is not None]
        first = {v: i for i, v in reversed(list(enumerate(values)))}
        top = sorted(Counter(values).items(), key=lambda x: (-x[1], first[x[0]]))[:3]
        assert (r.top3, r.first5) == ([v for v, _ in top], values[:5])
        sizes = [len(v) for v in values]
        assert (r.min_len, r.max_len) == (min(sizes, default=None), max(sizes, default=None))
        assert same(r.mean_len, statistics.fmean(sizes) if sizes else None) or abs(r.mean_len - statistics.fmean(sizes)) <= 0.00501


def test_numbers_and_confidence(table):
    df, rows = table
    for r in profile.profile_numeric(df).collect():
        v = numbers(rows, r.column)
        assert (r["count"], r.min, r.max) == (len(v), min(v), max(v)) and (r.zeros, r.negatives) == (v.count(0), sum(x < 0 for x in v))
        assert all(same(r[k], quantile(v, q)) for k, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
        assert same(r.mean, statistics.fmean(v)) and same(r.stddev, statistics.stdev(v))
    v = numbers(rows, "confidence")
    (r,) = profile.confidence_distribution(df).collect()
    between = lambda low, high: sum(low <= x < high for x in v)
    assert (r.high, r.medium, r.low) == (between(0.9, 9e9), between(0.7, 0.9), between(-9e9, 0.7))
    assert (r.bin_lt_06, r.bin_06_07, r.bin_07_08, r.bin_08_09, r.bin_ge_09) == (
        between(-9e9, 0.6), between(0.6, 0.7), between(0.7, 0.8), between(0.8, 0.9), between(0.9, 9e9))
    assert same(r["mean"], statistics.fmean(v)) and same(r["median"], quantile(v, 0.5)) and same(r["stddev"], statistics.stdev(v))


@pytest.mark.parametrize("column,flag,top,job", [
    ("category", "top5", 5, profile.category_distribution), ("company_name", "top10", 10, profile.company_coverage), ("location", "top20", 20, profile.geographic_distribution)])
def test_rankings(table, column, flag, top, job):
    df, rows = table
    values = [r[column] for r in rows if r[column] is not None]
    first = {v: i for i, v in reversed(list(enumerate(values)))}
    ranked = sorted(Counter(values).items(), key=lambda x: (-x[1], first[x[0]]))
    found = job(df).collect()
    assert {(r[column], r.events, r["rank"], r[flag]) for r in found} == {(v, n, i + 1, i < top) for i, (v, n) in enumerate(ranked)}
    if column == "category":
        singles = sorted((v for v, n in ranked if n == 1), key=first.get)[:10]
        assert {r.category for r in found if r.singleton_listed} == set(singles)


def test_times(table):
    df, _ = table
    times = [t.replace(tzinfo=timezone.utc) for (t,) in df.select(parse_event_time("found_at")).collect() if t is not None]
    want = Counter((t.year, t.month) for t in times) + Counter((t.year, None) for t in times)
    got = {(r.year, r.month): r for r in profile.temporal_profile(df).collect()}
    total = got.pop((None, None))
    assert {k: r.events for k, r in got.items()} == dict(want)
    assert total.events == len(times) and total.span_days == (max(times) - min(times)) // timedelta(days=1)
    assert [total[f"last_{d}"] for d in (30, 90, 365)] == [sum(t > AS_OF - timedelta(days=d) for t in times) for d in (30, 90, 365)]


def test_amounts(table):
    df, rows = table
    known = [r for r in rows if r["amount_normalized"] is not None and not math.isnan(r["amount_normalized"])]
    got = {r.financing_type: r for r in profile.financial_profile(df).collect()}
    every = got.pop("*ALL*")
    assert {k: r.events for k, r in got.items()} == dict(Counter(r["financing_type"] for r in known))
    amounts = numbers(rows, "amount_normalized")
    assert every.events == len(amounts) and same(every.sum, math.fsum(amounts)) and same(every["median"], quantile(amounts, 0.5))
    assert [x.ord for x in every.largest5] == [r["ord"] for r in sorted(known, key=lambda r: (-r["amount_normalized"], r["ord"]))[:5]]


def test_preview_and_examples(table):
    df, rows = table
    (r,) = profile.quality_preview(df).collect()
    v = numbers(rows, "confidence")
    for c in ("event_id", "summary", "category", "found_at", "company_name"):
        assert r[f"missing_{c}"] == sum(x[c] is None for x in rows)
    assert r.missing_confidence == len(rows) - len(v) and r.bad_conf == sum(not 0 <= x <= 1 for x in v)
    assert (r.dup_ids, r.dup_summaries) == tuple(len(rows) - len({x[c] for x in rows}) for c in ("event_id", "summary"))
    assert r.first20 == list(dict.fromkeys(x["category"] for x in rows if x["category"] is not None))[:20]
    examples = {x.kind: x.ord for x in profile.example_records(df).collect()}
    first = lambda rule: next((x["ord"] for x in rows if rule(x)), None)
    confident = lambda x: x["confidence"] is not None and not math.isnan(x["confidence"])
    want = {"high": first(lambda x: confident(x) and x["confidence"] >= 0.9), "low": first(lambda x: confident(x) and x["confidence"] < 0.7),
            "missing": first(lambda x: None in (x["summary"], x["company_name"], x["category"]))}
    assert examples == {k: o for k, o in want.items() if o is not None}
