"""Stored profiles against exact figures, added at once and file by file."""

import bisect
import math

import pytest

from tidemark.operators import file_profiles


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/event_records.parquet").select("source_file", "event_id", "category", "confidence", "amount_normalized", "location_data").cache()


def check(found, rows, columns):
    """Every figure within its allowed error; null stands for all files."""
    groups = {None: rows}
    for r in rows:
        groups.setdefault(r["source_file"], []).append(r)
    assert {(r["source_file"], r["column"]) for r in found} == {(f, c) for f in groups for c in columns}
    for r in found:
        values = [x[r["column"]] for x in groups[r["source_file"]]]
        known = [v for v in values if v is not None and v == v]
        distinct = len({str(v) if isinstance(v, list) else v for v in known})
        assert (r["rows"], r["nulls"]) == (len(values), len(values) - len(known))
        assert abs(r["distinct"] - distinct) <= max(1, 0.05 * distinct), (r, distinct)
        if r["column"] not in file_profiles.NUMBERS or not known:
            assert r["q1"] is r["median"] is r["q3"] is None
            continue
        known.sort()
        for share, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            e = max(1, 0.01 * len(known))
            assert bisect.bisect_left(known, v) <= share * len(known) + e and len(known) - bisect.bisect_right(known, v) <= (1 - share) * len(known) + e


def test_profiles_at_once_and_file_by_file(spark, events, tmp_path):
    rows = events.collect()
    check(file_profiles.profile_by_file(spark, events, str(tmp_path / "once")).collect(), rows, events.columns)
    files = sorted({r.source_file for r in rows})
    store = str(tmp_path / "by_file")
    for k in (1, 3, len(files)):
        found = file_profiles.profile_by_file(spark, events.where(events.source_file.isin(files[:k])), store)
        check(found.collect(), [r for r in rows if r.source_file in files[:k]], events.columns)


def test_known_files_are_not_read_again(spark, events, tmp_path):
    store = str(tmp_path / "profiles")
    file_profiles.add_file_profiles(spark, events, store)
    before = sorted(p.name for p in (tmp_path / "profiles").iterdir())
    file_profiles.add_file_profiles(spark, events.limit(100), store)
    assert sorted(p.name for p in (tmp_path / "profiles").iterdir()) == before


def test_odd_values(spark, tmp_path):
    rows = [("a", None, math.nan), ("a", "", 0.0), ("a", "x", -0.0), ("b", None, None)]
    df = spark.createDataFrame(rows, "source_file string, text string, confidence double")
    got = {(r.source_file, r.column): tuple(r)[2:] for r in file_profiles.profile_by_file(spark, df, str(tmp_path / "odd")).collect()}
    assert got["a", "text"] == (3, 1, 2, None, None, None) and got["b", "confidence"] == (1, 1, 0, None, None, None)
    assert got["a", "confidence"][:3] == (3, 1, 1) and got[None, "text"][:3] == (4, 2, 2)
    assert file_profiles.profile_by_file(spark, df.where("false"), str(tmp_path / "none")).where("rows > 0").count() == 0
