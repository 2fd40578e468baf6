"""Reading the input tables of a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``folder`` holds a readable table ``name``."""
    try:
        read_table(spark, folder, name).schema
        return True
    except Exception:
        return False


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table that jobs keep at ``path``; None before the first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
