"""Streaming jobs: feed ingest, re-delivery removal and hourly quality counts.

Each function takes a streaming DataFrame and the folders it may write to,
and starts a query with a checkpoint, so a stopped query resumes where it
left off. Outputs are written per micro-batch and keyed by the batch id:
a batch that is replayed after a failure overwrites its own output instead
of adding a second copy.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tidemark.operators.live import LiveFigures
from tidemark.sources import feed
from tidemark.sources.tables import read_stored


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path``, replacing a
    previous attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


# ---------------------------------------------------------------- feed ingest

def start_feed_ingest(lines: DataFrame, out_folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten feed lines as they arrive.

    Every micro-batch appends its events to ``<out>/events`` and its bad lines
    (with reasons) to ``<out>/quarantine``. The checkpoint records which input
    was consumed, and the per-batch overwrite makes a replayed batch
    harmless, so stopping and restarting neither loses nor repeats events.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_lines(feed.feed_files(batch)).persist()
        _write_batch(feed.flatten_events(parsed, keep=["arrived_at"]), f"{out_folder}/events", batch_id)
        _write_batch(feed.quarantined_lines(parsed), f"{out_folder}/quarantine", batch_id)
        parsed.unpersist()

    w = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


# ---------------------------------------------------------------- re-deliveries

def _not_redelivered(batch: DataFrame, earlier: DataFrame | None, window: timedelta) -> DataFrame:
    """The rows of ``batch`` whose id neither arrived at most ``window`` before in the batch, nor in ``earlier`` arrivals."""
    rows = batch.withColumn("fresh", F.lit(True))
    if earlier is not None:
        rows = rows.unionByName(earlier.select("event_id", "ingested_at", F.lit(False).alias("fresh")), allowMissingColumns=True)
    last = F.lag("ingested_at").over(Window.partitionBy("event_id").orderBy("fresh", "ingested_at", "ord"))
    since = F.unix_micros("ingested_at") - F.unix_micros(last)
    return rows.withColumn("kept", F.coalesce(since > window // timedelta(microseconds=1), F.lit(True))).where("fresh AND kept").drop("fresh", "kept")


def start_redelivery_filter(events: DataFrame, out_path: str, checkpoint: str, window: timedelta = timedelta(days=7),
                            trigger: dict | None = None) -> StreamingQuery:
    """Drop rows whose event id arrived at most ``window`` earlier; rows without an
    id are always kept.

    Input must arrive in ``ingested_at`` order. Every micro-batch leaves the last
    arrival of each of its ids under ``<checkpoint>/arrivals``. Later ones read
    those that are at most ``window`` old, so a batch costs the same however many
    came before it, and one that is replayed after a failure finds what it found
    at first.
    """
    has_id = F.coalesce(F.col("event_id") != "", F.lit(False))
    arrivals = f"{checkpoint}/arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("ingested_at")).first()[0]
        keyed = batch.where(has_id)
        known = read_stored(batch.sparkSession, arrivals)
        if known is not None and first is not None:
            known = known.where((F.col("batch_id") < batch_id) & (F.col("ingested_at") >= F.lit(first - window)))
        _write_batch(_not_redelivered(keyed, known, window).unionByName(batch.where(~has_id)), out_path, batch_id)
        _write_batch(keyed.groupBy("event_id").agg(F.max("ingested_at").alias("ingested_at")), arrivals, batch_id)

    src = events.select(F.col("ord").cast("long").alias("ord"), "event_id", "ingested_at")
    w = src.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- hourly counts

QUALITY_COUNT_COLUMNS = ["window_start", "rows", "missing_event_id", "missing_summary", "missing_category",
                         "missing_company", "missing_confidence", "bad_confidence"]


def hourly_quality_counts(events: DataFrame) -> DataFrame:
    """Per whole UTC hour of arrival: rows, missing critical fields and
    out-of-range confidences (a streaming or batch aggregate)."""
    conf = F.col("confidence").cast("double")
    bad = conf.isNotNull() & ~F.isnan(conf) & ((conf < 0) | (conf > 1))
    return events.groupBy(F.window("ingested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_id").isNull()).alias("missing_event_id"),
        F.count_if(F.col("summary").isNull()).alias("missing_summary"),
        F.count_if(F.col("category").isNull()).alias("missing_category"),
        F.count_if(F.col("company_name").isNull()).alias("missing_company"),
        F.count_if(conf.isNull() | F.isnan(conf)).alias("missing_confidence"),
        F.count_if(bad).alias("bad_confidence"),
    ).select(F.col("w.start").alias("window_start"), *QUALITY_COUNT_COLUMNS[1:])


def start_hourly_quality_counts(events: DataFrame, out_path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep per-hour quality counts current as rows arrive, late ones included.

    The aggregate runs in update mode: each micro-batch emits the hours whose
    counts changed, and those rows are written under the batch id. The
    current count of an hour is its row from the latest batch
    (:func:`latest_counts`).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_path, batch_id)

    w = hourly_quality_counts(events).writeStream.foreachBatch(handle).outputMode("update") \
        .option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def latest_counts(updates: DataFrame) -> DataFrame:
    """The newest emitted row of every hour from the update log."""
    return updates.groupBy("window_start").agg(
        F.max_by(F.struct(*QUALITY_COUNT_COLUMNS[1:]), F.col("batch_id")).alias("c")
    ).select("window_start", "c.*")


# ---------------------------------------------------------------- live figures

def start_live_figures(events: DataFrame, store: str, checkpoint: str, buckets: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Keep the event figures in ``store`` up to date with every batch (see :class:`tidemark.operators.live.LiveFigures`).

    A batch that is run again after a failure finds its rows already there, so nothing counts twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        LiveFigures(batch.sparkSession, store, buckets).add(batch)

    w = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
