"""A warehouse catalogue that another session opens by name."""

from tidemark.plans import monitor_jobs
from tidemark.sources import catalog


def test_another_session_finds_all_objects(spark, small, tmp_path):
    place = str(tmp_path / "catalog")
    found = {r.name: (r.kind, r.rows) for r in monitor_jobs.warehouse_catalog(spark, small, place).collect()}
    tables = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in monitor_jobs.CATALOG_TABLES}
    assert {n: found.pop(n) for n in tables} == {n: ("table", t.count()) for n, t in tables.items()}
    assert found == {
        "standard_categories": ("table", 5), "latest_quality_summary": ("view", 1), "quality_trends": ("view", tables["dw_assessments"].count()),
        "events_with_companies": ("view", monitor_jobs.events_with_companies(spark, small).count()),
        "data_freshness_summary": ("view", monitor_jobs.freshness_by_category(spark, small).count())}
    files = sorted(tmp_path.rglob("part-*"))
    monitor_jobs.warehouse_catalog(spark, small, place)
    assert sorted(tmp_path.rglob("part-*")) == files


def test_views_equal_the_jobs_and_show_later_rows(spark, small, tmp_path):
    place = str(tmp_path)
    catalog.create_catalog(spark, place, {t: spark.read.parquet(f"{small}/{t}.parquet") for t in monitor_jobs.CATALOG_TABLES})
    later = spark.newSession()
    catalog.open_catalog(later, place)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(later.table("events_with_companies")) == rows(monitor_jobs.events_with_companies(spark, small))
    assert rows(later.table("latest_quality_summary")) == rows(monitor_jobs.latest_quality_summary(spark, small))
    before = later.table("quality_trends").count()
    catalog.add_rows(spark, place, "dw_assessments", spark.read.parquet(f"{place}/tables/dw_assessments").limit(3))
    assert later.table("quality_trends").count() == before + 3
