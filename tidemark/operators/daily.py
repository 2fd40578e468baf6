"""Quality of the events that arrived on each day, compared with the day before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import rules
from tidemark.functions.expressions import is_missing, nan_to_null, round_half, utc_date


def daily_feed_alerts(df: DataFrame, critical: Sequence[str] = rules.CRITICAL_FIELDS, optional: Sequence[str] = rules.OPTIONAL_FIELDS,
                      completeness_fall: float = 5.0, duplicate_rise: float = 2.0, confidence_fall: float = 0.1) -> DataFrame:
    """Per UTC day of arrival: rows, completeness, duplicate rate and mean confidence, each with an alert.

    Only the day's own rows count, so an event delivered again on a later day is no
    duplicate. A day is compared with the latest earlier day that has rows; the
    first day has no alerts.
    """
    dated = df.withColumn("day", utc_date("ingested_at"))
    tiers = [[f for f in fields if f in df.columns] for fields in (critical, optional)]
    missing = {f: F.count_if(is_missing(f, df.schema[f].dataType)).alias(f"missing_{f}") for f in dict.fromkeys(tiers[0] + tiers[1])}
    days = dated.groupBy("day").agg(
        F.count("*").alias("rows"), F.avg(nan_to_null(F.col("confidence").cast("double"))).alias("mean_confidence"), *missing.values())

    def mean_rate(fields: list[str]) -> Column:
        rates = [(F.col("rows") - F.col(f"missing_{f}")) * F.lit(100.0) / F.col("rows") for f in fields]
        return sum(rates[1:], rates[0]) / len(rates) if rates else F.lit(0.0)

    value = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ("event_id", "summary")]))
    repeated = (dated.select("day", value.alias("v")).where("v.value IS NOT NULL").groupBy("day", "v.field", "v.value")
                .agg(F.count("*").alias("n")).where("n > 1").groupBy("day", "field").agg(F.sum("n").alias("members"))
                .groupBy("day").agg(F.max("members").alias("members")))
    scored = days.join(repeated, "day", "left").select(
        "day", "rows", round_half(mean_rate(tiers[0]) * 0.7 + mean_rate(tiers[1]) * 0.3, 2).alias("completeness"),
        (F.coalesce("members", F.lit(0)) * F.lit(100.0) / F.col("rows")).alias("duplicate_rate"), "mean_confidence")

    before = Window.orderBy("day")  # one row for each day
    fall = lambda c: round_half(F.lag(c).over(before) - F.col(c), 6)
    return scored.select(
        "*", F.coalesce(fall("completeness") > completeness_fall, F.lit(False)).alias("completeness_alert"),
        F.coalesce(-fall("duplicate_rate") > duplicate_rise, F.lit(False)).alias("duplicate_alert"),
        F.coalesce(fall("mean_confidence") > confidence_fall, F.lit(False)).alias("confidence_alert"))
