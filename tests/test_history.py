"""Assessment runs as monitoring sees them, and the verification of a load."""

from datetime import datetime, timezone
from decimal import Decimal

from tidemark.operators import monitor
from tidemark.plans import monitor_jobs, warehouse_jobs

SCORES = ["completeness", "uniqueness", "validity", "consistency", "timeliness", "overall"]


def _runs(spark, rows):
    columns = ", ".join(f"{d}_score decimal(5,2)" for d in SCORES)
    return spark.createDataFrame([(i, day and datetime(2025, 1, day, tzinfo=timezone.utc), *[None if x is None else Decimal(x) for x in scores])
                                  for i, day, *scores in rows], f"run_id long, assessment_date timestamp, {columns}")


def test_report_compares_with_the_latest_earlier_run(spark):
    as_of = datetime(2025, 1, 5, tzinfo=timezone.utc)
    run = _runs(spark, [(9, 5, 74, 97, 90, 80, 70, 83)])
    earlier = _runs(spark, [(1, 4, 99, 99, 99, 99, 99, 99), (2, 5, 80, 99, None, 80, 75, 85), (3, 6, 1, 1, 1, 1, 1, 1), (4, None, 2, 2, 2, 2, 2, 2)])
    got = {r.dimension: tuple(r)[2:] for r in monitor.run_report(run, earlier, as_of).collect()}
    assert got == {
        "completeness": (74, 80, -6, True, True), "uniqueness": (97, 99, -2, False, False), "validity": (90, None, None, False, False),
        "consistency": (80, 80, 0, False, False), "timeliness": (70, 75, -5, False, False), "overall": (83, 85, -2, False, False)}
    alone = monitor.run_report(run, earlier.where("false"), as_of).collect()
    assert len(alone) == 6 and all(r.previous is None and r.change is None and not r.alert for r in alone)


def test_monitoring_shows_a_recorded_run(spark, small):
    report = monitor_jobs.assess_and_monitor(spark, small).collect()
    run_id = report[0].run_id
    known = spark.read.parquet(f"{small}/dw_assessments.parquet")
    assert run_id > known.agg({"run_id": "max"}).first()[0]
    history = warehouse_jobs.history_dir(spark)
    score = {r.dimension: r.score for r in report}
    latest = monitor_jobs._assessments(spark, small, history).where(f"run_id = {run_id}").collect()
    assert [r.overall_score for r in latest] == [score["overall"]]
    assert monitor_jobs.threshold_breaches(spark, small, history).where(f"run_id = {run_id}").count() == sum(r.breach for r in report)
    monitor_jobs.assess_and_monitor(spark, small, run_id=run_id)
    assert monitor_jobs._assessments(spark, small, history).where(f"run_id = {run_id}").count() == 1
