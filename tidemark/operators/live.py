"""Event counts and confidence that stay right while events are delivered again.

The store keeps the latest row of each event in buckets, and the figures of each
bucket beside them. A batch replaces rows in some buckets and has only their figures
counted anew, so an event that changes its category leaves the old one. Counting the
same batch twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import nan_to_null
from tidemark.sources.buckets import BucketedTable

DIMENSIONS = ("category", "location")


def _latest(held: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if held is None else held.unionByName(batch)
    return rows.groupBy("key").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "key"]), F.struct("at", "ord")).alias("row")).select("key", "row.*")


def _figures(latest: DataFrame) -> DataFrame:
    """Sums for each bucket, dimension and value; null is a value."""
    confidence = nan_to_null(F.col("confidence").cast("double"))
    return reduce(DataFrame.unionByName, [
        latest.groupBy("part", F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(
            F.count("*").alias("events"), F.sum(confidence).alias("total"), F.count(confidence).alias("rated"), F.max("at").alias("newest"))
        for d in DIMENSIONS])


class LiveFigures:
    """Figures of the events seen so far, kept under the folder ``store``."""

    def __init__(self, spark: SparkSession, store: str, buckets: int = 64):
        self.events = BucketedTable(spark, f"{store}/events", "key", buckets)
        self.figures = BucketedTable(spark, f"{store}/figures", "part", buckets)

    def add(self, events: DataFrame) -> None:
        """Count ``events``. The latest row of an event id counts, however late it comes; rows without an id all count."""
        has_id = F.col("event_id").isNotNull() & (F.col("event_id") != "")
        key = F.when(has_id, F.concat(F.lit("id "), F.col("event_id"))).otherwise(F.concat(F.lit("row "), F.col("ord").cast("string")))
        rows = events.select(key.alias("key"), F.col("ingested_at").alias("at"), "ord", *DIMENSIONS, "confidence")
        touched = self.events.merge(_latest(None, rows), _latest)
        if touched:
            counted = _figures(self.events.read(touched).withColumn("part", self.events.bucket()))
            others = lambda held: held.where(~F.col("part").isin(touched))
            self.figures.merge(counted, lambda held, new: new if held is None else others(held).unionByName(new))

    def read(self) -> DataFrame | None:
        """``dimension, value, events, mean_confidence, newest``; None before the first event."""
        held = self.figures.read()
        return held and held.groupBy("dimension", "value").agg(
            F.sum("events").alias("events"), F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_confidence"), F.max("newest").alias("newest"))
