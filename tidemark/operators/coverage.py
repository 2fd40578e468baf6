"""Which quality assessment came before an event arrived, and which one after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import MICROS_PER_HOUR, micros_between, utc_date
from tidemark.functions.ranking import global_rank
from tidemark.session import shared_dir


def assessment_periods(assessments: DataFrame) -> DataFrame:
    """The periods between assessments: ``since`` and ``until``, with the runs and scores at both ends.

    The first period has no ``since`` and the last no ``until``. Of runs at the same
    time, the greatest id ends as the previous one and the smallest as the next.
    """
    dated = assessments.where("assessment_date IS NOT NULL").groupBy(F.col("assessment_date").alias("at")).agg(
        F.max("run_id").alias("last_run"), F.max_by("overall_score", "run_id").alias("last_score"), F.min("run_id").alias("first_run"))
    shared_dir(assessments.sparkSession)
    ranked = global_rank(dated, [F.col("at")], "rank")
    before = ranked.select("rank", F.col("at").alias("since"), F.col("last_run").alias("previous_run"), F.col("last_score").alias("previous_score"))
    after = ranked.select((F.col("rank") - 1).alias("rank"), F.col("at").alias("until"), F.col("first_run").alias("next_run"))
    return before.join(after, "rank", "full_outer").drop("rank")


def assessment_coverage(events: DataFrame, assessments: DataFrame) -> DataFrame:
    """``ord, previous_run, previous_score, next_run, hours_unchecked`` for every event.

    ``previous_run`` is the latest assessment at or before the event's arrival,
    ``next_run`` the earliest after it, ``hours_unchecked`` the time until then.
    Periods are matched by the days they touch, so the work is spread over days, and
    a day with very many events is split like any other skewed join.
    """
    arrivals = events.select("ord", "ingested_at", utc_date("ingested_at").alias("day"))
    days = arrivals.agg(F.min("day").alias("low"), F.max("day").alias("high")).first()
    periods = assessment_periods(assessments)
    touched = F.sequence(F.greatest(utc_date("since"), F.lit(days.low)), F.least(utc_date("until"), F.lit(days.high)))
    in_reach = (F.col("since").isNull() | (utc_date("since") <= F.lit(days.high))) & (F.col("until").isNull() | (utc_date("until") >= F.lit(days.low)))
    by_day = periods.where(in_reach).withColumn("day", F.explode(touched))
    matches = by_day.withColumnRenamed("day", "of_day")
    inside = (F.col("day") == F.col("of_day")) & (F.col("since").isNull() | (F.col("since") <= F.col("ingested_at"))) & (
        F.col("until").isNull() | (F.col("until") > F.col("ingested_at")))
    return arrivals.join(matches, inside, "left").select(
        "ord", "previous_run", "previous_score", "next_run", (micros_between("until", "ingested_at") / float(MICROS_PER_HOUR)).alias("hours_unchecked"))
