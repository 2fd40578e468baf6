"""Monitoring queries over the warehouse tables and the quality history.

Each function takes warehouse DataFrames (events, the event-company bridge,
companies, assessments, cleaning operations) and returns a result DataFrame.
Joins are plain equi-joins: the optimizer picks broadcast or sort-merge from
the sizes it sees at run time, and adaptive execution splits a skewed company
partition. Top-k results use ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import rules
from tidemark.functions.expressions import MICROS_PER_DAY, pct, title_case, utc_date
from tidemark.functions.frames import one_row

DEFAULT_AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _ts(a: datetime) -> Column:
    a = a if a.tzinfo else a.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(a.timestamp()) * 1_000_000 + a.microsecond))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, as a case-insensitive LIKE does."""
    return F.translate(c, _UPPER, _LOWER)


# ---------------------------------------------------------------- joined view

def events_with_companies(events: DataFrame, bridge: DataFrame, companies: DataFrame) -> DataFrame:
    """Events joined through the bridge to their companies (inner joins)."""
    e = events.select("event_id", "summary", "category", "confidence", "found_at", "effective_date", "location",
                      "amount", "data_quality_score")
    b = bridge.select("event_id", "company_id", "relationship_type")
    c = companies.select("company_id", F.col("name").alias("company_name"), "domain", "industry")
    return e.join(b, "event_id").join(c, "company_id").select(
        "event_id", "summary", "category", "confidence", "found_at", "effective_date", "location", "amount",
        "data_quality_score", "company_id", "company_name", "domain", "industry", "relationship_type",
    )


def events_by_company(joined: DataFrame, text: str = "labs", limit: int = 100) -> DataFrame:
    """Events of companies whose name contains ``text`` (ASCII case ignored), newest first."""
    hit = ascii_lower(F.col("company_name")).contains(text.translate(str.maketrans(_UPPER, _LOWER)))
    return (
        joined.filter(hit)
        .orderBy(F.col("found_at").desc_nulls_last(), "event_id", "company_id")
        .limit(limit)
        .select("event_id", "company_id", "company_name", "found_at")
    )


def high_impact_events(joined: DataFrame, min_confidence: float = 0.8, days: int = 30,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Events with confidence at least ``min_confidence`` found within ``days`` of ``as_of``."""
    cutoff = _ts(as_of - timedelta(days=days))
    return (
        joined.filter((F.col("confidence") >= F.lit(min_confidence)) & (F.col("found_at") >= cutoff))
        .select("event_id", "company_id", "confidence", "found_at")
    )


def recent_high_confidence(joined: DataFrame, min_confidence: float = 0.8, days: int = 30, limit: int = 20,
                           as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest ``limit`` events with confidence above ``min_confidence`` found
    after ``as_of`` minus ``days``."""
    cutoff = _ts(as_of - timedelta(days=days))
    return (
        joined.filter((F.col("confidence") > F.lit(min_confidence)) & (F.col("found_at") > cutoff))
        .orderBy(F.col("found_at").desc_nulls_last(), "event_id", "company_id")
        .limit(limit)
    )


def event_feed(recent: DataFrame, limit: int = 10, cut: int = 80) -> DataFrame:
    """Display rows: cut summary, readable category label and a confidence band."""
    s = F.col("summary")
    summary_cut = F.when(F.length(s) > cut, F.concat(F.substring(s, 1, cut), F.lit("..."))).otherwise(s)
    label = title_case(F.regexp_replace(F.col("category"), "_", " "))
    conf = F.col("confidence")
    band = F.when(conf > 0.9, "high").when(conf > 0.8, "medium").otherwise("low")
    return (
        recent.orderBy(F.col("found_at").desc_nulls_last(), "event_id", "company_id").limit(limit)
        .select("event_id", "company_id", summary_cut.alias("summary_cut"), label.alias("category_label"),
                band.alias("band"))
    )


def top_companies(joined: DataFrame, limit: int = 10) -> DataFrame:
    """Company names with the most events, with mean confidence."""
    return (
        joined.groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("events"), F.avg(F.col("confidence").cast("double")).alias("mean_confidence"))
        .orderBy(F.col("events").desc(), F.col("company_name").asc_nulls_first())
        .limit(limit)
    )


# ---------------------------------------------------------------- events only

def freshness_by_category(events: DataFrame) -> DataFrame:
    """Per category over events with an effective date: lag statistics and the share within a week."""
    lag = F.col("detection_lag_days")
    return (
        events.filter(F.col("effective_date").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg(lag.cast("double")).alias("mean_lag"),
            F.max("found_at").alias("newest"),
            F.min("found_at").alias("oldest"),
            F.count_if(lag <= 7).alias("within_7"),
        )
        .withColumn("within_7_pct", pct(F.col("within_7"), F.col("events")))
    )


def events_by_category(events: DataFrame) -> DataFrame:
    """Per category: events, mean confidence and mean row quality score."""
    return events.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.col("confidence").cast("double")).alias("mean_confidence"),
        F.avg(F.col("data_quality_score").cast("double")).alias("mean_quality"),
    )


def quality_by_location(events: DataFrame, min_events: int = 5, limit: int = 20) -> DataFrame:
    """Locations with more than ``min_events`` events: the ``limit`` lowest mean quality scores."""
    return (
        events.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("events"), F.avg(F.col("data_quality_score").cast("double")).alias("mean_quality"))
        .filter(F.col("events") > min_events)
        .orderBy(F.col("mean_quality").asc_nulls_last(), "location")
        .limit(limit)
    )


def top_confidence_events(events: DataFrame, limit: int = 5) -> DataFrame:
    """The most confident events."""
    return (
        events.orderBy(F.col("confidence").desc_nulls_last(), F.col("found_at").desc_nulls_last(), "event_id")
        .limit(limit)
        .select("event_id", "summary", "confidence", "found_at")
    )


def top_categories(events: DataFrame, limit: int = 10) -> DataFrame:
    """The most frequent non-null categories."""
    return (
        events.filter(F.col("category").isNotNull())
        .groupBy("category").agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), "category")
        .limit(limit)
    )


# ---------------------------------------------------------------- history

def _dimension_scores(assessments: DataFrame, dims: Sequence[str] = rules.DIMENSIONS) -> DataFrame:
    """One row per run and dimension: run_id, dimension, idx (dimension order), score."""
    entries = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.lit(i).alias("idx"), F.col(f"{d}_score").alias("score"))
        for i, d in enumerate(dims)
    ])
    return assessments.select("run_id", F.inline(entries))


def latest_quality_summary(assessments: DataFrame, cleaning_ops: DataFrame) -> DataFrame:
    """The assessment with the latest date (then the greatest run id) and its cleaning-operation count."""
    cols = ["run_id", "assessment_date", "overall_score", "completeness_score", "uniqueness_score",
            "validity_score", "consistency_score", "timeliness_score"]
    latest = assessments.agg(
        F.max_by(F.struct(*cols), F.struct("assessment_date", "run_id")).alias("a")
    ).select("a.*").filter(F.col("run_id").isNotNull())
    ops = (
        cleaning_ops.filter(F.col("assessment_id").isNotNull())
        .groupBy(F.col("assessment_id").alias("run_id")).agg(F.count(F.lit(1)).alias("cleaning_ops"))
    )
    return latest.join(ops, "run_id", "left").select(*cols, F.coalesce("cleaning_ops", F.lit(0)).alias("cleaning_ops"))


def quality_trends(assessments: DataFrame, days: int = 30, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Assessments dated on or after the date of ``as_of`` minus ``days``, oldest first."""
    since = F.date_sub(utc_date(_ts(as_of)), days)
    return (
        assessments.filter(utc_date("assessment_date") >= since)
        .orderBy("assessment_date", "run_id")
        .select("run_id", "assessment_date", "overall_score", "assessment_type")
    )


def threshold_breaches(assessments: DataFrame, targets: dict[str, float] = rules.MONITOR_TARGETS) -> DataFrame:
    """Per run, dimensions scoring below their monitoring target, with the gap and a severity."""
    scores = _dimension_scores(assessments, list(targets))
    target = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(v).cast("decimal(5,2)"))])
    t = target[F.col("dimension")]
    gap = (t - F.col("score")).cast("decimal(6,2)")
    return (
        scores.filter(F.col("score").isNotNull() & (F.col("score") < t))
        .select("run_id", "dimension", F.col("score").cast("decimal(5,2)").alias("score"), gap.alias("gap"),
                F.when(gap > 20, "high").otherwise("medium").alias("severity"))
    )


def run_report(run: DataFrame, earlier: DataFrame, as_of: datetime, targets: dict[str, float] = rules.MONITOR_TARGETS,
               drops: dict[str, float] = rules.ALERT_DROPS) -> DataFrame:
    """Each score of one assessment ``run`` against the latest of the ``earlier`` runs up to ``as_of``.

    ``breach``: the score is below its target. ``alert``: it fell by more than its
    allowed drop. Both are false for scores without a target or an earlier run.
    """
    names = [*rules.DIMENSIONS, "overall"]
    scores = F.struct(*[F.col(f"{d}_score").alias(d) for d in names])
    last = earlier.where(F.col("assessment_date") <= F.lit(as_of)).agg(F.max_by(scores, F.struct("assessment_date", "run_id")).alias("before"))
    entry = lambda d: F.struct(F.lit(d).alias("dimension"), F.col("now")[d].alias("score"), F.col("before")[d].alias("previous"),
                               F.lit(targets.get(d)).cast("double").alias("target"), F.lit(drops.get(d)).cast("double").alias("drop"))
    both = one_row(run.select("run_id", scores.alias("now")), last)
    return both.select("run_id", F.inline(F.array(*map(entry, names)))).select(
        "run_id", "dimension", "score", "previous", (F.col("score") - F.col("previous")).cast("decimal(6,2)").alias("change"),
        F.coalesce(F.col("score") < F.col("target"), F.lit(False)).alias("breach"),
        F.coalesce(F.col("previous") - F.col("score") > F.col("drop"), F.lit(False)).alias("alert"))


def metric_alerts(assessments: DataFrame, drops: dict[str, float] = rules.ALERT_DROPS) -> DataFrame:
    """Alerts between consecutive runs where a score fell by more than its allowed drop.

    The history holds one row per run, so ordering it in one window is cheap.
    """
    w = Window.orderBy("assessment_date", "run_id")
    parts = []
    for dim, limit in drops.items():
        c = F.col(f"{dim}_score")
        prev = F.lag(c).over(w)
        parts.append(
            assessments.select(
                "run_id", F.lit(dim).alias("dimension"), prev.cast("decimal(5,2)").alias("previous"),
                c.cast("decimal(5,2)").alias("current"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    limit = F.create_map(*[x for k, v in drops.items() for x in (F.lit(k), F.lit(v))])
    d = (F.col("previous") - F.col("current")).cast("decimal(6,2)")
    return out.withColumn("drop", d).filter(F.col("drop") > limit[F.col("dimension")])


def priority_issues(assessments: DataFrame, marks: dict[str, float] = rules.PASS_MARKS,
                    impacts: dict[str, str] = rules.DIMENSION_IMPACT, limit: int = 5) -> DataFrame:
    """Per run, failing dimensions ranked by score (lowest first), at most ``limit``."""
    scores = _dimension_scores(assessments, list(marks))
    mark = F.create_map(*[x for k, v in marks.items() for x in (F.lit(k), F.lit(v))])
    impact = F.create_map(*[x for k, v in impacts.items() for x in (F.lit(k), F.lit(v))])
    failing = scores.filter(F.col("score").isNotNull() & (F.col("score") < mark[F.col("dimension")]))
    w = Window.partitionBy("run_id").orderBy("score", "idx")
    return (
        failing.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("run_id", "dimension", F.col("score").cast("decimal(5,2)").alias("score"),
                F.when(F.col("score") < 70, "high").otherwise("medium").alias("severity"),
                F.col("rank").cast("int").alias("rank"), impact[F.col("dimension")].alias("impact"))
    )


def improvement_roadmap(assessments: DataFrame, dims: Sequence[str] = rules.DIMENSIONS) -> DataFrame:
    """Per run, dimensions below 95 with priority, target gain, effort and number of actions."""
    scores = _dimension_scores(assessments, dims).filter(F.col("score").isNotNull() & (F.col("score") < 95))
    low = F.col("score") < 80
    return scores.select(
        "run_id", "dimension", F.col("score").cast("decimal(5,2)").alias("score"),
        F.when(low, "high").otherwise("medium").alias("priority"),
        F.when(low, 15).otherwise(5).cast("int").alias("target_min"),
        F.when(low, 20).otherwise(10).cast("int").alias("target_max"),
        F.when(low, "medium").otherwise("low").alias("effort"),
        F.when(low, 3).otherwise(2).cast("int").alias("actions"),
    )


__all__ = [
    "events_with_companies", "events_by_company", "high_impact_events", "recent_high_confidence", "event_feed",
    "top_companies", "freshness_by_category", "events_by_category", "quality_by_location", "top_confidence_events",
    "top_categories", "latest_quality_summary", "quality_trends", "threshold_breaches", "metric_alerts",
    "priority_issues", "improvement_roadmap", "MICROS_PER_DAY",
]


# ---------------------------------------------------------------- result SQL
# Plain SQL (DuckDB dialect) stating what each monitoring query returns, over
# the warehouse tables registered as views under their own names. Tests run
# these next to the DataFrame jobs and compare the results.

_JOINED_SQL = """
    SELECT e.event_id, e.summary, e.category, e.confidence, e.found_at, e.effective_date, e.location,
           e.amount, e.data_quality_score, c.company_id, c.name AS company_name, c.domain, c.industry,
           b.relationship_type
    FROM dw_events e
    JOIN dw_event_companies b ON e.event_id = b.event_id
    JOIN dw_companies c ON b.company_id = c.company_id
"""

EVENTS_WITH_COMPANIES_SQL = _JOINED_SQL

FRESHNESS_BY_CATEGORY_SQL = """
    SELECT category, count(*) AS events, avg(detection_lag_days) AS mean_lag,
           max(found_at) AS newest, min(found_at) AS oldest,
           count(*) FILTER (WHERE detection_lag_days <= 7) AS within_7,
           round(100.0 * count(*) FILTER (WHERE detection_lag_days <= 7) / count(*), 2) AS within_7_pct
    FROM dw_events WHERE effective_date IS NOT NULL GROUP BY category
"""

EVENTS_BY_CATEGORY_SQL = """
    SELECT category, count(*) AS events, avg(CAST(confidence AS DOUBLE)) AS mean_confidence,
           avg(CAST(data_quality_score AS DOUBLE)) AS mean_quality
    FROM dw_events GROUP BY category
"""

TOP_COMPANIES_SQL = f"""
    SELECT company_name, count(*) AS events, avg(CAST(confidence AS DOUBLE)) AS mean_confidence
    FROM ({_JOINED_SQL}) j GROUP BY company_name ORDER BY events DESC, company_name LIMIT 10
"""

QUALITY_BY_LOCATION_SQL = """
    SELECT location, count(*) AS events, avg(CAST(data_quality_score AS DOUBLE)) AS mean_quality
    FROM dw_events WHERE location IS NOT NULL GROUP BY location HAVING count(*) > 5
    ORDER BY mean_quality, location LIMIT 20
"""

RECENT_HIGH_CONFIDENCE_SQL = f"""
    SELECT event_id, company_id, confidence, found_at FROM ({_JOINED_SQL}) j
    WHERE confidence > 0.8 AND found_at > TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY
    ORDER BY found_at DESC, event_id, company_id LIMIT 20
"""

HIGH_IMPACT_EVENTS_SQL = f"""
    SELECT event_id, company_id, confidence, found_at FROM ({_JOINED_SQL}) j
    WHERE confidence >= 0.8 AND found_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY
"""

EVENTS_BY_COMPANY_SQL = f"""
    SELECT event_id, company_id, company_name, found_at FROM ({_JOINED_SQL}) j
    WHERE lower(company_name) LIKE '%labs%'
    ORDER BY found_at DESC, event_id, company_id LIMIT 100
"""

TOP_CONFIDENCE_EVENTS_SQL = """
    SELECT event_id, summary, confidence, found_at FROM dw_events
    ORDER BY confidence DESC, found_at DESC, event_id LIMIT 5
"""

TOP_CATEGORIES_SQL = """
    SELECT category, count(*) AS events FROM dw_events WHERE category IS NOT NULL
    GROUP BY category ORDER BY events DESC, category LIMIT 10
"""

LATEST_QUALITY_SUMMARY_SQL = """
    SELECT a.run_id, a.assessment_date, a.overall_score, a.completeness_score, a.uniqueness_score,
           a.validity_score, a.consistency_score, a.timeliness_score,
           (SELECT count(*) FROM dw_cleaning_ops o WHERE o.assessment_id = a.run_id) AS cleaning_ops
    FROM dw_assessments a ORDER BY a.assessment_date DESC, a.run_id DESC LIMIT 1
"""

QUALITY_TRENDS_SQL = """
    SELECT run_id, assessment_date, overall_score, assessment_type FROM dw_assessments
    WHERE CAST(timezone('UTC', assessment_date) AS DATE) >= DATE '2025-09-01' - INTERVAL 30 DAY
"""

THRESHOLD_BREACHES_SQL = """
    WITH s AS (
        SELECT run_id, 'completeness' AS dimension, completeness_score AS score, 75 AS target FROM dw_assessments
        UNION ALL SELECT run_id, 'uniqueness', uniqueness_score, 95 FROM dw_assessments
        UNION ALL SELECT run_id, 'validity', validity_score, 90 FROM dw_assessments
        UNION ALL SELECT run_id, 'consistency', consistency_score, 75 FROM dw_assessments
        UNION ALL SELECT run_id, 'timeliness', timeliness_score, 70 FROM dw_assessments
    )
    SELECT run_id, dimension, score, CAST(target - score AS DECIMAL(6,2)) AS gap,
           CASE WHEN target - score > 20 THEN 'high' ELSE 'medium' END AS severity
    FROM s WHERE score IS NOT NULL AND score < target
"""

IMPROVEMENT_ROADMAP_SQL = """
    WITH s AS (
        SELECT run_id, 'completeness' AS dimension, completeness_score AS score FROM dw_assessments
        UNION ALL SELECT run_id, 'uniqueness', uniqueness_score FROM dw_assessments
        UNION ALL SELECT run_id, 'validity', validity_score FROM dw_assessments
        UNION ALL SELECT run_id, 'consistency', consistency_score FROM dw_assessments
        UNION ALL SELECT run_id, 'timeliness', timeliness_score FROM dw_assessments
    )
    SELECT run_id, dimension, score,
           CASE WHEN score < 80 THEN 'high' ELSE 'medium' END AS priority,
           CASE WHEN score < 80 THEN 15 ELSE 5 END AS target_min,
           CASE WHEN score < 80 THEN 20 ELSE 10 END AS target_max,
           CASE WHEN score < 80 THEN 'medium' ELSE 'low' END AS effort,
           CASE WHEN score < 80 THEN 3 ELSE 2 END AS actions
    FROM s WHERE score IS NOT NULL AND score < 95
"""

METRIC_ALERTS_SQL = """
    WITH o AS (
        SELECT run_id, completeness_score, uniqueness_score,
               lag(completeness_score) OVER (ORDER BY assessment_date, run_id) AS prev_c,
               lag(uniqueness_score) OVER (ORDER BY assessment_date, run_id) AS prev_u
        FROM dw_assessments
    )
    SELECT run_id, 'completeness' AS dimension, prev_c AS previous, completeness_score AS current,
           CAST(prev_c - completeness_score AS DECIMAL(6,2)) AS "drop"
    FROM o WHERE prev_c - completeness_score > 5
    UNION ALL
    SELECT run_id, 'uniqueness', prev_u, uniqueness_score, CAST(prev_u - uniqueness_score AS DECIMAL(6,2))
    FROM o WHERE prev_u - uniqueness_score > 2
"""
