"""Jobs that review what was delivered and what was loaded: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import assess, daily, enrich, verify
from tidemark.session import output_dir
from tidemark.sources.sinks import new_run_id, read_run_partition, write_run_partition
from tidemark.sources.tables import read_table

WAREHOUSE = ["dw_events", "dw_companies", "dw_event_companies", "dw_assessments", "dw_quality_metrics", "dw_cleaning_ops"]


def _warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in WAREHOUSE}


def fuzzy_duplicates_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate summaries within each company."""
    return assess.fuzzy_duplicates(read_table(spark, folder, "event_records"), within=["company_name"])


def recover_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts and currencies read from the amount text of the events."""
    return enrich.recover_amounts(read_table(spark, folder, "event_records"))


def funding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Funding of each company per year and currency."""
    return enrich.funding_report(read_table(spark, folder, "event_records"))


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    """The companies of the event table, and whether the warehouse knows them."""
    return enrich.company_master(read_table(spark, folder, "event_records"), read_table(spark, folder, "dw_companies"))


def daily_feed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each day's arrivals against the day before."""
    return daily.daily_feed_alerts(read_table(spark, folder, "event_records"))


def verify_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows that break a constraint or point to nothing, and count them for each check."""
    tables, run_id = _warehouse(spark, folder), new_run_id()
    broken = verify.broken_rows(tables)
    path = write_run_partition(broken, f"{output_dir(spark)}/broken_rows", run_id)
    return verify.check_summary(tables, read_run_partition(spark, path, run_id, broken.schema))


def profile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Fill and distinct counts of every warehouse column."""
    return verify.data_dictionary(_warehouse(spark, folder))
