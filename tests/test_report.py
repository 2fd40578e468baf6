"""The saved report is plain JSON that says what the scorecard says."""

import json

import pytest

from tidemark.functions import rules
from tidemark.operators import assess, report


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_report_follows_the_scorecard(spark, data_dir, tmp_path, table):
    events = spark.read.parquet(f"{data_dir}/{table}/event_records.parquet")
    card = {r.dimension: r for r in assess.quality_scorecard(events).collect()}
    report.save_report(report.quality_report(events), str(tmp_path / "report"))
    (file,) = (tmp_path / "report").glob("part-*")

    def refuse(name):
        raise ValueError(name)

    saved = json.loads(file.read_text(), parse_constant=refuse)
    assert saved["rows"] == events.count() and saved["assessed_at"].startswith("2025-09-01T00:00:00")
    assert [d["dimension"] for d in saved["dimensions"]] == [*rules.DIMENSIONS, "overall"]
    assert all(d["metrics"] for d in saved["dimensions"][:5])
    failing = sorted((d for d in rules.DIMENSIONS if not card[d].passes), key=lambda d: card[d].score)
    got = {r.dimension: r for r in report.read_report(spark, str(tmp_path / "report")).collect()}
    for d, r in got.items():
        score = card[d].score
        assert (r.score, r.passes) == (score, card[d].passes)
        assert (r.rank, r.severity) == ((failing.index(d) + 1, "high" if score < 70 else "medium") if d in failing else (None, None))
        assert r.priority == (None if d == "overall" or score >= 95 else "high" if score < 80 else "medium")


def test_report_compares_the_spellings_of_each_column_once(spark, data_dir, monkeypatch):
    events = spark.read.parquet(f"{data_dir}/sf0.001/event_records.parquet")
    compared, join = [], assess.similar_pairs
    monkeypatch.setattr(assess, "similar_pairs", lambda items, *a, **b: compared.append(items) or join(items, *a, **b))
    report.quality_report(events)
    assert len(compared) == len(assess.SPELLINGS)
