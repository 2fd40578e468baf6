"""Assessment jobs: each reads the flat event table of a folder and scores it.

Every job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables,
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import assess, report
from tidemark.session import output_dir
from tidemark.sources.sinks import new_run_id
from tidemark.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_records")


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Which configured fields are too incomplete to trust."""
    return assess.field_completeness(_events(spark, folder))


def completeness_score(spark: SparkSession, folder: str) -> DataFrame:
    return assess.completeness_score(_events(spark, folder))


def critical_field_gate(spark: SparkSession, folder: str) -> DataFrame:
    return assess.critical_field_gate(_events(spark, folder))


def missing_examples(spark: SparkSession, folder: str) -> DataFrame:
    return assess.missing_examples(_events(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return assess.exact_duplicates(_events(spark, folder))


def composite_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return assess.composite_duplicates(_events(spark, folder))


def fuzzy_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return assess.fuzzy_duplicates(_events(spark, folder))


def approx_fuzzy_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return assess.approx_fuzzy_duplicates(_events(spark, folder))


def uniqueness_score(spark: SparkSession, folder: str) -> DataFrame:
    return assess.uniqueness_score(_events(spark, folder))


def validate_uuid(spark: SparkSession, folder: str) -> DataFrame:
    return assess.validate_uuid(_events(spark, folder))


def validate_range(spark: SparkSession, folder: str) -> DataFrame:
    return assess.validate_range(_events(spark, folder))


def validate_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return assess.validate_timestamps(_events(spark, folder))


def validate_domain(spark: SparkSession, folder: str) -> DataFrame:
    return assess.validate_domain(_events(spark, folder))


def validate_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return assess.validate_amounts(_events(spark, folder))


def validity_score(spark: SparkSession, folder: str) -> DataFrame:
    return assess.validity_score(_events(spark, folder))


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    return assess.category_variants(_events(spark, folder))


def location_variants(spark: SparkSession, folder: str) -> DataFrame:
    return assess.location_variants(_events(spark, folder))


def company_variants(spark: SparkSession, folder: str) -> DataFrame:
    return assess.company_variants(_events(spark, folder))


def amount_formats(spark: SparkSession, folder: str) -> DataFrame:
    return assess.amount_formats(_events(spark, folder))


def consistency_score(spark: SparkSession, folder: str) -> DataFrame:
    return assess.consistency_score(_events(spark, folder))


def detection_lag(spark: SparkSession, folder: str) -> DataFrame:
    return assess.detection_lag(_events(spark, folder))


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return assess.data_freshness(_events(spark, folder))


def effective_date_split(spark: SparkSession, folder: str) -> DataFrame:
    return assess.effective_date_split(_events(spark, folder))


def timeliness_score(spark: SparkSession, folder: str) -> DataFrame:
    return assess.timeliness_score(_events(spark, folder))


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Five dimension scores of the flat event table and the weighted overall score."""
    return assess.quality_scorecard(_events(spark, folder))


def quick_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return assess.quick_scorecard(_events(spark, folder))


def quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of each source file, to find the feeds that lower quality."""
    return assess.quality_by_file(_events(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the assessment of the event table as a JSON report, and return what the file says of each dimension."""
    path = f"{output_dir(spark)}/quality_report-{new_run_id()}"
    report.save_report(report.quality_report(_events(spark, folder)), path)
    return report.read_report(spark, path)
