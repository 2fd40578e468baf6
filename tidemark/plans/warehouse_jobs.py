"""Warehouse jobs: load cleaned events into warehouse tables and record the
quality history of each run.

Targets live under ``<output>/warehouse`` (companies, news_articles, events,
event_companies, event_articles, and the rejected rows with their reasons);
history tables under ``<output>/history``. Every job returns a DataFrame
computed from checkpointed inputs, so calling it again returns the same rows
and writes nothing new.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import assess, warehouse
from tidemark.plans import clean_jobs
from tidemark.session import output_dir
from tidemark.sources import load_files
from tidemark.sources.buckets import BucketedTable
from tidemark.sources.sinks import new_run_id, write_run_partition
from tidemark.sources.tables import read_table

AS_OF = warehouse.DEFAULT_AS_OF
ENVELOPE_ORDER = ["file_name", "record", "pos"]


def _warehouse_dir(spark: SparkSession) -> str:
    return f"{output_dir(spark)}/warehouse"


def history_dir(spark: SparkSession) -> str:
    """The folder where assessment runs are recorded."""
    return f"{output_dir(spark)}/history"


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_jobs.clean_and_write(spark, read_table(spark, folder, "event_records"))


def fact_from_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse event rows of the cleaned flat event table."""
    return warehouse.fact_from_flat(_cleaned(spark, folder))


def companies_from_flat(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.companies_from_flat(_cleaned(spark, folder))


def _checked_envelope_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts = load_files.fact_from_envelopes(read_table(spark, folder, "load_files"))
    return warehouse.check_constraints(facts, read_table(spark, folder, "dw_events"), ENVELOPE_ORDER)


def check_constraints(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Candidate events of the load files, accepted or rejected with reasons.

    Rejected rows are written to ``rejected_events`` under the run id.
    """
    checked = _checked_envelope_facts(spark, folder).checkpoint(eager=True)
    write_run_partition(checked.filter(~F.col("accepted")), f"{_warehouse_dir(spark)}/rejected_events",
                        new_run_id())
    return checked.select("file_name", "record", "pos", "event_id", "accepted", "reasons")


def _counts(target: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")) \
        .select(F.lit(target).alias("target"), "accepted", "rejected")


def _load(spark: SparkSession, targets: list[tuple[str, DataFrame, list[str]]], run_id: int) -> DataFrame:
    """Write accepted rows of every target (keyed, append-only) and rejected rows
    with their reasons; return accepted and rejected counts per target."""
    wh = _warehouse_dir(spark)
    counts = None
    for name, checked, keys in targets:
        checked = checked.checkpoint(eager=True)
        rows = checked.filter("accepted").drop("accepted", "reasons")
        warehouse.append_new(spark, warehouse.as_stored(rows, name), f"{wh}/{name}", keys)
        write_run_partition(checked.filter(~F.col("accepted")).select(
            F.lit(name).alias("target"), F.to_json(F.struct(*[c for c in checked.columns if c != "reasons"]))
            .alias("row"), "reasons"), f"{wh}/rejected/{name}", run_id)
        c = _counts(name, checked)
        counts = c if counts is None else counts.unionByName(c)
    return counts.checkpoint(eager=True)


def _accept_unless(df: DataFrame, reason_cols: list[tuple[str, object]]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in reason_cols]),
                       lambda r: r.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def load_warehouse_from_files(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Load the load files into the five warehouse tables with constraint checks.

    Unparsable files are quarantined whole. Events that fail a constraint are
    rejected with reasons; bridge rows follow their event. Reloading the same files adds nothing.
    """
    run_id = new_run_id()
    files = read_table(spark, folder, "load_files")
    write_run_partition(load_files.unparsable_files(files), f"{_warehouse_dir(spark)}/quarantine_files", run_id)
    companies = _accept_unless(load_files.companies_from_envelopes(files), [])
    articles = _accept_unless(load_files.articles_from_envelopes(files), [])
    events = warehouse.reject_large_amounts(_checked_envelope_facts(spark, folder)).checkpoint(eager=True)
    ok_events = events.filter("accepted").select(F.col("event_id").alias("_ok")).distinct()
    bridges = load_files.event_bridges(files).join(ok_events, F.col("event_id") == F.col("_ok"), "left")
    def bridge_rows(kind: str, other: str, extra: list[str]) -> DataFrame:
        rows = bridges.filter(F.col("kind") == kind).select("event_id", F.col("other_id").alias(other), *extra, "_ok")
        checks = [("event_rejected", F.col("_ok").isNull()), ("null_key", F.col(other).isNull() | (F.col(other) == ""))]
        return _accept_unless(rows, checks).drop("_ok")

    event_companies = bridge_rows("company", "company_id", ["relationship_type"])
    event_articles = bridge_rows("article", "article_id", [])
    return _load(spark, [
        ("companies", companies, ["company_id"]),
        ("news_articles", articles, ["article_id"]),
        ("events", events.drop("file_name", "record", "pos"), ["event_id"]),
        ("event_companies", event_companies, ["event_id", "company_id"]),
        ("event_articles", event_articles, ["event_id", "article_id"]),
    ], run_id)


def load_warehouse_from_flat(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Load the cleaned flat event table into events, companies and the bridge."""
    return load_flat(spark, _cleaned(spark, folder), read_table(spark, folder, "dw_events"), as_of)


def load_flat(spark: SparkSession, cleaned: DataFrame, loaded_events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Load cleaned flat rows; ``loaded_events`` holds the ids already in the warehouse."""
    run_id = new_run_id()
    facts = warehouse.fact_from_flat(cleaned, keep=["ord", "amount_normalized"])
    checked = warehouse.check_constraints(facts, loaded_events, ["ord"])
    events = warehouse.reject_large_amounts(checked, "amount_normalized").checkpoint(eager=True)
    companies = _accept_unless(warehouse.companies_from_flat(cleaned), [])
    ok_events = events.filter("accepted").select(F.col("event_id").alias("_ok")).distinct()
    bridge = warehouse.bridge_from_flat(cleaned).join(ok_events, F.col("event_id") == F.col("_ok"), "left")
    bridge = _accept_unless(bridge, [("event_rejected", F.col("_ok").isNull())]).drop("_ok")
    return _load(spark, [
        ("events", events.drop("ord", "amount_normalized"), ["event_id"]),
        ("companies", companies, ["company_id"]),
        ("event_companies", bridge, ["event_id", "company_id"]),
    ], run_id)


def verify_load(spark: SparkSession, cleaned: DataFrame, loaded_events: DataFrame) -> DataFrame:
    """Checks of the loaded tables after :func:`load_flat`: ``metric, value``, where every value should be 0.

    Counts event ids held twice, valid cleaned events found neither in the
    target nor among ``loaded_events`` or the rejected rows, and bridge rows
    that point to no event or company.
    """
    events, companies, bridge = [spark.read.parquet(f"{_warehouse_dir(spark)}/{t}") for t in ("events", "companies", "event_companies")]
    rejected = spark.read.parquet(f"{_warehouse_dir(spark)}/rejected/events").select(F.get_json_object("row", "$.event_id").alias("event_id"))
    held = events.select("event_id").union(loaded_events.select("event_id")).union(rejected)
    found = {
        "repeated_events": events.groupBy("event_id").count().where("count > 1"),
        "lost_events": cleaned.select("event_id").where("event_id IS NOT NULL").distinct().join(held, "event_id", "left_anti"),
        "links_without_event": bridge.join(events, "event_id", "left_anti"),
        "links_without_company": bridge.join(companies, "company_id", "left_anti"),
    }
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count("*").cast("double").alias("value")).select(F.lit(m).alias("metric"), "value") for m, rows in found.items()])


def upsert_events(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The events table after merging the load files' events by event id; main columns only.

    The table is kept in buckets of its ids, and the merge writes only those that the batch touches.
    """
    known = read_table(spark, folder, "dw_events").withColumnRenamed("run_id", "load_run_id")
    table = BucketedTable(spark, f"{_warehouse_dir(spark)}/events_merged-{new_run_id()}", "event_id")
    table.merge(known, lambda held, rows: rows)
    facts = load_files.fact_from_envelopes(read_table(spark, folder, "load_files"))
    batch = warehouse.first_per_event(facts, ENVELOPE_ORDER)
    table.merge(batch, lambda held, rows: warehouse.upsert_events(known.where("false") if held is None else held, rows, as_of))
    merged = table.read()
    return (known if merged is None else merged).select(
        "event_id", "summary", "category", "confidence", "found_at", "created_at", "updated_at")


# ---------------------------------------------------------------- history

def _scorecard(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    return assess.quality_scorecard(read_table(spark, folder, "event_records"), as_of).checkpoint(eager=True)


def record_assessment(spark: SparkSession, events: DataFrame, run_id: int, as_of: datetime = AS_OF,
                      config_version: str = "1.0", assessment_type: str = "comprehensive") -> DataFrame:
    """Score ``events`` and record the run: metric rows first, then the
    assessment row as the commit marker. Both replace only their own run's
    partition, so a rerun with the same ``run_id`` leaves one row."""
    card = assess.quality_scorecard(events, as_of).checkpoint(eager=True)
    total = events.agg(F.count(F.lit(1)).alias("total_records"))
    hist = history_dir(spark)
    metrics = warehouse.metric_rows(card, run_id, as_of)
    metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("assessment_id") \
        .parquet(f"{hist}/quality_metrics")
    row = warehouse.assessment_row(card, run_id, total, as_of, config_version, assessment_type).checkpoint(eager=True)
    row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id") \
        .parquet(f"{hist}/assessments")
    return row


def assess_and_record(spark: SparkSession, folder: str, run_id: int | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Score the event table and append the run to the assessment and metric history."""
    run_id = run_id if run_id is not None else new_run_id()
    row = record_assessment(spark, read_table(spark, folder, "event_records"), run_id, as_of)
    return row.drop("notes")


def assessment_history(spark: SparkSession, folder: str, run_id: int | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """The assessment history with this run's row added (replacing a row with the same run id)."""
    run_id = run_id if run_id is not None else new_run_id()
    row = record_assessment(spark, read_table(spark, folder, "event_records"), run_id, as_of)
    existing = read_table(spark, folder, "dw_assessments")
    kept = existing.join(row.select("run_id"), "run_id", "left_anti")
    return kept.unionByName(row.select(*existing.columns)).select("run_id", "overall_score")


def metric_history(spark: SparkSession, folder: str, run_id: int | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Metric rows of one scored run with their pass marks and flags."""
    run_id = run_id if run_id is not None else new_run_id()
    card = _scorecard(spark, folder, as_of)
    return warehouse.metric_rows(card, run_id, as_of).drop("measured_at")


def cleaning_history(spark: SparkSession, folder: str, run_id: int | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Three cleaning-operation rows of one cleaning run."""
    from tidemark.operators import clean

    run_id = run_id if run_id is not None else new_run_id()
    raw = read_table(spark, folder, "event_records")
    audited = clean.clean_events_audited(raw, as_of).checkpoint(eager=True)
    stats = clean.cleaning_stats(raw, audited)
    ops = warehouse.cleaning_ops_rows(stats, run_id, as_of).checkpoint(eager=True)
    ops.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("assessment_id") \
        .parquet(f"{history_dir(spark)}/cleaning_ops")
    return ops.drop("operation_date")
