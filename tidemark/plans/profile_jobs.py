"""Profiling jobs over the flat event table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import file_profiles, profile
from tidemark.session import output_dir
from tidemark.sources.sinks import new_run_id
from tidemark.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_records")


def profile_structure(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_structure(_events(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(_events(spark, folder))


def profile_text(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_text(_events(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_numeric(_events(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_column_profile(_events(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_distribution(_events(spark, folder))


def company_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.company_coverage(_events(spark, folder))


def geographic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.geographic_distribution(_events(spark, folder))


def confidence_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.confidence_distribution(_events(spark, folder))


def temporal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.temporal_profile(_events(spark, folder))


def financial_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.financial_profile(_events(spark, folder))


def quality_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_preview(_events(spark, folder))


def example_records(spark: SparkSession, folder: str) -> DataFrame:
    return profile.example_records(_events(spark, folder))


def profile_by_file(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Column profiles of each source file and of all files; files that ``store`` already holds are not read again."""
    store = store or f"{output_dir(spark)}/file_profiles-{new_run_id()}"
    return file_profiles.profile_by_file(spark, _events(spark, folder), store)


def event_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Event figures at every level of category, location and month."""
    return profile.event_breakdown(_events(spark, folder))
