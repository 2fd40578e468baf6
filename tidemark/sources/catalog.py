"""A warehouse that later sessions can query by name: stored tables, views over them, and lookup tables.

Everything lies under one folder: each table as Parquet files, and a table of
definitions with the query of every view. Views are stored as text and run anew each
time, so they show rows that are added to their tables later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import rules
from tidemark.operators import monitor
from tidemark.sources.tables import read_stored

VIEWS = {
    "events_with_companies": monitor.EVENTS_WITH_COMPANIES_SQL,
    "latest_quality_summary": monitor.LATEST_QUALITY_SUMMARY_SQL,
    "data_freshness_summary": monitor.FRESHNESS_BY_CATEGORY_SQL,
    "quality_trends": "SELECT run_id, assessment_date, overall_score, assessment_type FROM dw_assessments",
}


def category_lookup(spark: SparkSession) -> DataFrame:
    """``standard_name, business_impact`` of the categories that have one."""
    return spark.createDataFrame(rules.CATEGORY_IMPACT, "standard_name string, business_impact string")


def create_catalog(spark: SparkSession, place: str, tables: dict[str, DataFrame], views: dict[str, str] = VIEWS) -> None:
    """Store ``tables`` and the definitions of ``views`` under the folder ``place``.

    What is there already stays, so creating a catalogue again changes nothing, and one
    that stopped halfway can be completed.
    """
    for name, rows in tables.items():
        if read_stored(spark, f"{place}/tables/{name}") is None:
            rows.write.mode("ignore").parquet(f"{place}/tables/{name}")
    if read_stored(spark, f"{place}/definitions") is None:
        found = [(i, n, "table", None) for i, n in enumerate(tables)] + [(len(tables) + i, n, "view", text) for i, (n, text) in enumerate(views.items())]
        spark.createDataFrame(found, "place int, name string, kind string, query string").coalesce(1).write.mode("ignore").parquet(f"{place}/definitions")


def add_rows(spark: SparkSession, place: str, name: str, rows: DataFrame) -> None:
    """Append ``rows`` to a stored table; its columns and types stay as they are."""
    held = spark.read.parquet(f"{place}/tables/{name}").schema
    rows.select(*[F.col(f.name).cast(f.dataType) for f in held]).write.mode("append").parquet(f"{place}/tables/{name}")


def open_catalog(spark: SparkSession, place: str) -> dict[str, str]:
    """Make all stored objects known to the session by their names; returns the kind of each, ``table`` or ``view``."""
    kinds = {}
    for d in spark.read.parquet(f"{place}/definitions").orderBy("place").collect():
        query = d.query or f"SELECT * FROM parquet.`{place}/tables/{d.name}`"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{d.name}` AS {query}")
        kinds[d.name] = d.kind
    return kinds
