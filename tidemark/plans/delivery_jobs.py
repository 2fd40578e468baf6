"""Jobs that follow the event table through its daily deliveries: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history, spellings
from tidemark.session import output_dir
from tidemark.sources.buckets import BucketedTable
from tidemark.sources.sinks import new_run_id
from tidemark.sources.tables import read_table


def event_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """All versions of every event. Only days that ``store`` has not seen are merged into it."""
    events = read_table(spark, folder, "event_records")
    table = BucketedTable(spark, store or f"{output_dir(spark)}/event_history-{new_run_id()}", "event_id")
    history.apply_deliveries(table, events)
    versions = table.read()
    if versions is None:
        versions = history.add_versions(None, events.where("false"))
    return versions.select("event_id", "version", "valid_from", "valid_to", "deliveries", "event.summary", "event.category", "event.confidence")


def new_spellings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Spellings of categories, locations and companies that resemble an earlier one. Only days that ``store`` has not seen are compared."""
    store = store or f"{output_dir(spark)}/spellings-{new_run_id()}"
    spellings.add_deliveries(spark, read_table(spark, folder, "event_records"), store)
    return spellings.new_spellings(spark, store)
