"""Cleaning jobs over the flat event table of a folder.

Each step job shows one cleaning step on the table it would see inside the
full run; :func:`clean_events` runs them all in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import assess, clean, learn
from tidemark.session import output_dir
from tidemark.sources.sinks import new_run_id, read_run_partition, write_cleaned, write_results
from tidemark.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_records")


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """First row per raw event id."""
    return clean.dedup_by_key(_events(spark, folder)).select("ord", "event_id")


def dedup_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate summaries within a company removed, after key deduplication."""
    out = clean.dedup_similar(clean.dedup_by_key(_events(spark, folder)))
    return out.select("ord", "company_name", "summary", "confidence")


def dedup_composite(spark: SparkSession, folder: str) -> DataFrame:
    """First row per (company, category, effective date), after the two steps before it."""
    df = clean.dedup_similar(clean.dedup_by_key(_events(spark, folder)))
    return clean.dedup_composite(df).select("ord", "company_name", "category", "effective_date")


def standardize_locations(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.standardize_locations(_events(spark, folder))
    return out.select("ord", "location_raw", "location")


def cluster_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping from each standardized location to its cluster's canonical value."""
    return clean.location_clusters(clean.standardize_locations(_events(spark, folder)))


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    return clean.category_mapping(_events(spark, folder))


def standardize_companies(spark: SparkSession, folder: str) -> DataFrame:
    return clean.standardize_companies(_events(spark, folder))


def repair_confidence(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.repair_confidence(_events(spark, folder))
    return out.select("ord", "confidence", F.col("audit_confidence_changed").alias("changed"))


def repair_ids(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.repair_ids(_events(spark, folder))
    return out.select("ord", "event_id", F.col("audit_id_replaced").alias("changed"))


def repair_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.repair_timestamps(_events(spark, folder))
    return out.select("ord", "found_at", "effective_date", "article_published_at",
                      F.col("audit_dates_nulled").alias("nulled"))


def repair_amounts(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.repair_amounts(_events(spark, folder))
    return out.select("ord", "amount", "amount_raw", "amount_normalized", F.col("audit_amounts_nulled").alias("nulled"))


def infer_categories(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.infer_categories(_events(spark, folder))
    return out.select("ord", "category", F.col("audit_category_inferred").alias("filled"))


def learned_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories learned from the summaries, for events without one and for a test."""
    return learn.learned_categories(_events(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing confidence filled with the median of deduplicated, repaired values."""
    df = clean.dedup_composite(clean.dedup_similar(clean.dedup_by_key(_events(spark, folder))))
    out = clean.impute_median(clean.repair_confidence(df))
    return out.select("ord", "confidence", F.col("audit_confidence_imputed").alias("filled"))


def impute_from_column(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.impute_from_column(clean.repair_timestamps(_events(spark, folder)))
    return out.select("ord", "effective_date", F.col("audit_effective_filled").alias("filled"))


def drop_unusable(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_unusable(_events(spark, folder)).select("ord", "event_id", "summary")


def row_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    return clean.row_quality_score(_events(spark, folder)).select("ord", "data_quality_score", "was_cleaned")


def clean_and_write(spark: SparkSession, raw: DataFrame, as_of: datetime = assess.DEFAULT_AS_OF,
                    out_folder: str | None = None) -> DataFrame:
    """Clean ``raw``, write the cleaned rows (Parquet and CSV) and the cleaning
    statistics under the run id, and return the cleaned rows read back from
    the written Parquet, so later steps start from stored data."""
    out_folder = out_folder or output_dir(spark)
    run_id = new_run_id()
    audited = clean.clean_events_audited(raw, as_of).checkpoint(eager=True)
    cleaned = audited.drop(*clean.AUDIT_COLUMNS)
    paths = write_cleaned(cleaned, out_folder, run_id)
    write_results(clean.cleaning_stats(raw, audited), out_folder, "cleaning_stats", run_id)
    return read_run_partition(spark, paths["parquet"], run_id, cleaned.schema)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The fully cleaned flat event table, as written for the run."""
    return clean_and_write(spark, _events(spark, folder))


def clean_by_file(spark: SparkSession, folder: str) -> DataFrame:
    out = clean.clean_by_file(_events(spark, folder))
    return out.select("ord", "source_file", "event_id", "summary", "category", "confidence", "location",
                      "data_quality_score")


def cleaning_stats(spark: SparkSession, folder: str) -> DataFrame:
    raw = _events(spark, folder)
    return clean.cleaning_stats(raw, clean.clean_events_audited(raw))


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned events, computed once for all that is asked of them."""
    return clean.clean_events(_events(spark, folder)).checkpoint(eager=True)


def cleaning_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaning_effectiveness(_cleaned(spark, folder))


def residual_variants(spark: SparkSession, folder: str) -> DataFrame:
    return clean.residual_variants(_cleaned(spark, folder))


def business_rules(spark: SparkSession, folder: str) -> DataFrame:
    return assess.business_rules(_cleaned(spark, folder))
