"""What was known about each event, and when: versions built from daily deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions.expressions import utc_date
from tidemark.sources.buckets import BucketedTable

#: Columns that say how a row arrived, not what it says.
ARRIVAL = ("ord", "source_file", "ingested_at")


def _content(rows: DataFrame) -> Column:
    """A digest of all that a row says: nulls are equal, and so are NaNs; 0.0 equals -0.0."""

    def plain(f: T.StructField) -> Column:
        c = F.col(f.name)
        return F.when(F.isnan(c), F.lit("NaN")).otherwise((c + F.lit(0.0)).cast("string")) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c

    return F.sha2(F.to_json(F.struct(*[plain(f).alias(f.name) for f in rows.schema if f.name not in (*ARRIVAL, "event_id")])), 256)


def _runs(rows: DataFrame, *within: str) -> DataFrame:
    """Neighbouring rows with the same content as one: its first row, and all their deliveries."""
    in_order = Window.partitionBy("event_id", *within).orderBy("valid_from", "ord")
    same = F.coalesce(F.lag("content").over(in_order) == F.col("content"), F.lit(False))
    numbered = rows.withColumn("starts", (~same).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    others = [c for c in rows.columns if c not in ("event_id", "deliveries", *within)]
    first = F.min_by(F.struct(*others), F.struct("valid_from", "ord"))
    return numbered.groupBy("event_id", *within, "run").agg(first.alias("first"), F.sum("deliveries").alias("deliveries")).select(
        "event_id", *within, "first.*", "deliveries", "run")


def add_versions(held: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The versions in ``held``, continued by rows that arrived after all of them.

    Columns: ``event_id, version, valid_from, valid_to, deliveries, content`` and
    ``event``, the row as first delivered in that version. The runs of each day are
    found first, so an event that is delivered very often is no single task's work.
    """
    rows = delivered.select(
        "event_id", F.col("ingested_at").alias("valid_from"), F.lit(1).cast("long").alias("deliveries"), _content(delivered).alias("content"), "ord",
        F.struct(*[c for c in delivered.columns if c != "event_id"]).alias("event"), F.lit(0).alias("version"), utc_date("ingested_at").alias("day"))
    runs = _runs(rows, "day").drop("day", "run")
    closed = None
    if held is not None:
        changed = held.join(delivered.select("event_id").distinct(), "event_id", "left_semi")
        current = changed.where("valid_to IS NULL")
        runs = runs.unionByName(current.select(*[F.lit(-1).cast("long").alias("ord") if c == "ord" else F.col(c) for c in runs.columns]))
        closed = held.join(delivered.select("event_id").distinct(), "event_id", "left_anti").unionByName(changed.where("valid_to IS NOT NULL"))
    versions = _runs(runs)
    by_event = Window.partitionBy("event_id").orderBy("run")
    first = F.greatest(F.first("version").over(by_event), F.lit(1))
    out = versions.select("event_id", (first + F.col("run") - 1).cast("int").alias("version"), "valid_from",
                          F.lead("valid_from").over(by_event).alias("valid_to"), "deliveries", "content", "event")
    return out if closed is None else closed.select(*out.columns).unionByName(out)


def apply_deliveries(table: BucketedTable, events: DataFrame) -> list[int]:
    """Merge the days of ``events`` that come after the last one merged into ``table``; returns the buckets written.

    A delivery is all rows that arrive on one UTC date, and must be complete. Rows
    without an event id are left out. Merging a day again changes nothing.
    """
    day = utc_date("ingested_at")
    last = table.mark()
    new = events if last is None else events.where(day > F.lit(last).cast("date"))
    latest = new.agg(F.max(day)).first()[0]
    if latest is None:
        return []
    return table.merge(new.where("event_id IS NOT NULL AND event_id != ''"), add_versions, mark=str(latest))
