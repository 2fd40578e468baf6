"""Monitoring jobs over the warehouse tables of a folder.

Every job takes ``(spark, folder)`` where ``folder`` holds the warehouse
tables (``dw_events``, ``dw_event_companies``, ``dw_companies``,
``dw_assessments``, ``dw_cleaning_ops``) as Parquet, and returns a DataFrame.
The jobs on the quality history also take ``history``, the folder where runs
are recorded (``warehouse_jobs.history_dir``); its runs then count as well.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import coverage, monitor
from tidemark.plans import warehouse_jobs
from tidemark.session import output_dir
from tidemark.sources import catalog
from tidemark.sources.sinks import new_run_id
from tidemark.sources.tables import read_table, table_exists

WAREHOUSE_TABLES = ["dw_events", "dw_companies", "dw_event_companies", "dw_assessments", "dw_cleaning_ops",
                    "news_articles", "event_articles"]
CATALOG_TABLES = ["dw_events", "dw_companies", "dw_event_companies", "dw_assessments", "dw_quality_metrics", "dw_cleaning_ops"]


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.events_with_companies(
        read_table(spark, folder, "dw_events"),
        read_table(spark, folder, "dw_event_companies"),
        read_table(spark, folder, "dw_companies"),
    )


def _assessments(spark: SparkSession, folder: str, history: str | None) -> DataFrame:
    """One row per assessment run; a run recorded under ``history`` replaces one with the same id."""
    given = read_table(spark, folder, "dw_assessments")
    if history is None:
        return given
    recorded = spark.read.schema(given.schema).parquet(f"{history}/assessments").select(*given.columns)
    return given.join(recorded.select("run_id"), "run_id", "left_anti").select(*given.columns).unionByName(recorded)


def events_with_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse events joined through the bridge to their companies."""
    return _joined(spark, folder)


def events_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Events of companies whose name contains ``labs``, newest first, at most 100."""
    return monitor.events_by_company(_joined(spark, folder))


def high_impact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with confidence at least 0.8 found within 30 days."""
    return monitor.high_impact_events(_joined(spark, folder))


def recent_high_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 20 events with confidence above 0.8 found within 30 days."""
    return monitor.recent_high_confidence(_joined(spark, folder)).select("event_id", "company_id", "confidence",
                                                                         "found_at")


def event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Display feed built from the recent high-confidence events."""
    return monitor.event_feed(monitor.recent_high_confidence(_joined(spark, folder)))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.top_companies(_joined(spark, folder))


def freshness_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.freshness_by_category(read_table(spark, folder, "dw_events"))


def events_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.events_by_category(read_table(spark, folder, "dw_events"))


def quality_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.quality_by_location(read_table(spark, folder, "dw_events"))


def top_confidence_events(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.top_confidence_events(read_table(spark, folder, "dw_events"))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.top_categories(read_table(spark, folder, "dw_events"))


def latest_quality_summary(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return monitor.latest_quality_summary(_assessments(spark, folder, history),
                                          read_table(spark, folder, "dw_cleaning_ops"))


def quality_trends(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return monitor.quality_trends(_assessments(spark, folder, history))


def threshold_breaches(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return monitor.threshold_breaches(_assessments(spark, folder, history))


def metric_alerts(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return monitor.metric_alerts(_assessments(spark, folder, history))


def priority_issues(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return monitor.priority_issues(_assessments(spark, folder, history))


def improvement_roadmap(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return monitor.improvement_roadmap(_assessments(spark, folder, history))


def assess_and_monitor(spark: SparkSession, folder: str, run_id: int | None = None, as_of: datetime = warehouse_jobs.AS_OF,
                       history: str | None = None) -> DataFrame:
    """Score the event table, record the run, and report each score against the latest run before it.

    Without ``run_id`` the run gets one above all in the history.
    """
    before = _assessments(spark, folder, history)
    if run_id is None:
        # Above all others, and yet not the id that another run at the same time would take.
        run_id = (before.agg(F.max("run_id")).first()[0] or 0) + 1 + new_run_id() % 2**31
    row = warehouse_jobs.record_assessment(spark, read_table(spark, folder, "event_records"), run_id, as_of)
    return monitor.run_report(row, before.where(F.col("run_id") != run_id), as_of)


def table_counts(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Row counts of the warehouse tables; 0 for a table that cannot be read.

    Counts of Parquet tables come from file footers, so no rows are scanned.
    """
    parts = []
    for name in tables or WAREHOUSE_TABLES:
        if table_exists(spark, folder, name):
            parts.append(read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "rows"))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Table counts plus the result sizes of four monitoring queries (their caps apply)."""
    sizes = [
        ("events_by_category", events_by_category(spark, folder)),
        ("top_companies", top_companies(spark, folder)),
        ("quality_by_location", quality_by_location(spark, folder)),
        ("recent_high_confidence", recent_high_confidence(spark, folder)),
    ]
    out = table_counts(spark, folder)
    for name, df in sizes:
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return out


def assessment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each event, the assessments before and after its arrival."""
    return coverage.assessment_coverage(read_table(spark, folder, "event_records"), read_table(spark, folder, "dw_assessments"))


def warehouse_catalog(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Store the warehouse as a catalogue, open it in a new session, and count the rows of each object there."""
    place = place or f"{output_dir(spark)}/catalog-{new_run_id()}"
    tables = {t: read_table(spark, folder, t) for t in CATALOG_TABLES}
    catalog.create_catalog(spark, place, tables | {"standard_categories": catalog.category_lookup(spark)})
    later = spark.newSession()
    kinds = catalog.open_catalog(later, place)
    return reduce(DataFrame.unionByName, [
        later.table(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows") for name, kind in kinds.items()])
