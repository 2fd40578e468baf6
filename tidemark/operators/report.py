"""An assessment as one JSON document for other tools: scores, the metrics behind them, issues and a roadmap."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import rules
from tidemark.functions.expressions import nan_to_null
from tidemark.functions.frames import attach_scalars
from tidemark.operators import assess
from tidemark.session import shared_dir

#: The form of the document.
REPORT = """
    assessed_at timestamp, rows bigint,
    dimensions array<struct<dimension: string, score: double, passes: boolean, metrics: map<string, double>>>,
    issues array<struct<rank: int, dimension: string, score: double, severity: string>>,
    roadmap array<struct<dimension: string, score: double, priority: string>>
"""


def report_metrics(events: DataFrame, areas: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """``dimension, metric, value``: what each score is made of; ``areas`` are the consistency areas of ``events``."""
    part = lambda dimension, df, metric, value: df.select(
        F.lit(dimension).alias("dimension"), metric.alias("metric"), nan_to_null(value.cast("double")).alias("value"))
    named = lambda *columns: F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in columns])).alias("m")
    timely = [assess.data_freshness(events, as_of).select(named("le_30", "mean_age", "median_age")),
              assess.detection_lag(events).select(named("mean", "median", "negative"))]
    return reduce(DataFrame.unionByName, [
        part("completeness", assess.field_completeness(events), F.concat(F.lit("complete_pct "), "field"), F.col("pct")),
        part("uniqueness", assess.exact_duplicates(events), F.concat(F.lit("repeated_rows "), "column"), F.col("members")),
        part("validity", assess.validity_checks(events), F.concat(F.lit("valid_pct "), "check"), F.col("pct")),
        part("consistency", areas, F.concat(F.lit("score "), "area"), F.col("score")),
        part("timeliness", timely[0], F.concat(F.lit("age_days "), "m.metric"), F.col("m.value")),
        part("timeliness", timely[1], F.concat(F.lit("lag_hours "), "m.metric"), F.col("m.value"))])


def quality_report(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The assessment of ``events`` as one row in the form of :data:`REPORT`.

    Issues are the dimensions that do not pass, the lowest score first. The roadmap
    lists all dimensions below 95, whether they pass or not.
    """
    dimensions = [*rules.DIMENSIONS, "overall"]
    place = F.array_position(F.array(*map(F.lit, dimensions)), F.col("dimension"))
    pairs = F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value"))))
    shared_dir(events.sparkSession)
    areas = assess.consistency_areas(events).checkpoint(eager=True)
    metrics = report_metrics(events, areas, as_of).groupBy("dimension").agg(pairs.alias("metrics"))
    card = assess.quality_scorecard(events, as_of, areas=areas).join(metrics, "dimension", "left").select(
        place.alias("place"), "dimension", "score", "passes", F.coalesce("metrics", F.create_map().cast("map<string, double>")).alias("metrics"))
    scores = card.agg(F.array_sort(F.collect_list(F.struct("place", "dimension", "score", "passes", F.map_entries("metrics").alias("metrics")))).alias("scores"))
    single = F.filter("scores", lambda s: s["dimension"] != "overall")
    failing = F.array_sort(F.transform(F.filter(single, lambda s: ~s["passes"]), lambda s: F.struct(s["score"].alias("score"), s["place"].alias("place"), s["dimension"].alias("dimension"))))

    def issue(s: Column, i: Column) -> Column:
        return F.struct((i + 1).alias("rank"), s["dimension"].alias("dimension"), s["score"].alias("score"),
                        F.when(s["score"] < 70, F.lit("high")).otherwise(F.lit("medium")).alias("severity"))

    def step(s: Column) -> Column:
        return F.struct(s["dimension"].alias("dimension"), s["score"].alias("score"), F.when(s["score"] < 80, F.lit("high")).otherwise(F.lit("medium")).alias("priority"))

    entries = F.transform("scores", lambda e: F.struct(e["dimension"].alias("dimension"), e["score"].alias("score"), e["passes"].alias("passes"),
                                                        F.map_from_entries(e["metrics"]).alias("metrics")))
    return attach_scalars(events.agg(F.count("*").alias("rows")), scores).select(
        assess.as_instant(as_of).alias("assessed_at"), "rows", entries.alias("dimensions"), F.transform(failing, issue).alias("issues"),
        F.transform(F.filter(single, lambda s: s["score"] < 95), step).alias("roadmap"))


def save_report(report: DataFrame, path: str) -> None:
    """Write the report as the one JSON document under ``path``; what is missing is null."""
    report.coalesce(1).write.option("ignoreNullFields", False).json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``dimension, score, passes, severity, rank, priority`` from a saved report; null where a dimension has no issue or no roadmap entry."""
    report = spark.read.schema(REPORT).json(path)
    find = lambda entries, field: F.try_element_at(F.filter(entries, lambda e: e["dimension"] == F.col("d.dimension")), F.lit(1))[field].alias(field)
    return report.select("issues", "roadmap", F.explode("dimensions").alias("d")).select(
        "d.dimension", "d.score", "d.passes", find("issues", "severity"), find("issues", "rank"), find("roadmap", "priority"))
