"""Checks of the warehouse tables as they are stored: broken rows and a data dictionary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.expressions import pct

CHECKS = {
    "dw_events": ["confidence_range", "negative_lag"],
    "dw_event_companies": ["unknown_event", "unknown_company", "repeated_link"],
    "dw_quality_metrics": ["unknown_run"],
    "dw_cleaning_ops": ["unknown_run"],
}


def broken_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, check, row, times``: every row that fails a check, as JSON text.

    Links between an event and a company that occur more than once are one row,
    and ``times`` says how many are superfluous. It is 1 for all other checks.
    """

    def failed(table: str, check: str, rows: DataFrame, times: Column | None = None) -> DataFrame:
        content = [c for c in rows.columns if c != "_count"]
        return rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.to_json(F.struct(*content)).alias("row"),
                           (F.lit(1) if times is None else times).cast("long").alias("times"))

    def unknown(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
        return rows.join(known.select(F.col(known_key).alias("_known")), F.col(key) == F.col("_known"), "left_anti")

    events, links, runs = tables["dw_events"], tables["dw_event_companies"], tables["dw_assessments"]
    link = ["event_id", "company_id", "relationship_type"]
    repeated = links.dropna(subset=link).groupBy(*link).agg(F.count("*").alias("_count")).where("_count > 1")
    parts = [
        failed("dw_events", "confidence_range", events.where("confidence < 0 OR confidence > 1")),
        failed("dw_events", "negative_lag", events.where("detection_lag_days < 0")),
        failed("dw_event_companies", "unknown_event", unknown(links, "event_id", events, "event_id")),
        failed("dw_event_companies", "unknown_company", unknown(links, "company_id", tables["dw_companies"], "company_id")),
        failed("dw_event_companies", "repeated_link", repeated, F.col("_count") - 1),
        failed("dw_quality_metrics", "unknown_run", unknown(tables["dw_quality_metrics"], "assessment_id", runs, "run_id")),
        failed("dw_cleaning_ops", "unknown_run",
               unknown(tables["dw_cleaning_ops"].where("assessment_id IS NOT NULL"), "assessment_id", runs, "run_id")),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_summary(tables: dict[str, DataFrame], broken: DataFrame) -> DataFrame:
    """Per check: the rows of its table, how many of them are in ``broken``, and whether none is."""
    checks = reduce(DataFrame.unionByName, [
        tables[t].agg(F.count("*").alias("rows")).select(
            F.lit(t).alias("table_name"), F.explode(F.array(*map(F.lit, names))).alias("check"), "rows")
        for t, names in CHECKS.items()])
    found = broken.groupBy("table_name", "check").agg(F.sum("times").alias("found"))
    violations = F.coalesce("found", F.lit(0)).cast("long")
    return checks.join(found, ["table_name", "check"], "left").select(
        "table_name", "check", "rows", violations.alias("violations"), (violations == 0).alias("passes"))


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls and distinct values, and for boolean columns the trues and falses."""

    def describe(name: str, df: DataFrame) -> DataFrame:
        booleans = {f.name for f in df.schema if isinstance(f.dataType, T.BooleanType)}
        measures = [F.count("*").alias("rows")]
        for i, c in enumerate(df.columns):
            measures += [F.count(F.col(c)).alias(f"filled{i}"), F.count_distinct(F.col(c)).alias(f"distinct{i}")]
            if c in booleans:
                measures += [F.count_if(F.col(c)).alias(f"trues{i}"), F.count_if(~F.col(c)).alias(f"falses{i}")]
        flag = lambda k, i, c: (F.col(f"{k}{i}") if c in booleans else F.lit(None).cast("long")).alias(k)
        entries = [F.struct(F.lit(c).alias("column"), (F.col("rows") - F.col(f"filled{i}")).alias("nulls"), F.col(f"distinct{i}").alias("distinct"),
                            flag("trues", i, c), flag("falses", i, c)) for i, c in enumerate(df.columns)]
        return df.agg(*measures).select(F.lit(name).alias("table_name"), "rows", F.inline(F.array(*entries)))

    found = reduce(DataFrame.unionByName, [describe(n, df) for n, df in tables.items()])
    return found.select("table_name", "column", "rows", "nulls", "distinct", "trues", "falses",
                        pct(F.col("trues"), F.col("rows")).alias("true_pct"))
