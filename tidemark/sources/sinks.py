"""Writing results: cleaned rows, statistics and result tables.

Every write goes to a folder the caller names (by default under the
cluster's shared checkpoint folder) and is partitioned by ``run_id``. A run
overwrites only its own partition, so rerunning a run is idempotent and other
runs are untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_run_id() -> int:
    """A new positive 64-bit id, so that no run writes over another's results."""
    return uuid.uuid4().int >> 65


def read_run_partition(spark: SparkSession, path: str, run_id: int, schema: T.StructType) -> DataFrame:
    """The rows that a run wrote with :func:`write_run_partition`; none if it wrote none."""
    columns = T.StructType([*schema.fields, T.StructField("run_id", T.LongType())])
    return spark.read.schema(columns).parquet(path).where(F.col("run_id") == run_id).drop("run_id")


def _csv_safe(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_run_partition(df: DataFrame, path: str, run_id: int, fmt: str = "parquet") -> str:
    """Write ``df`` as the ``run_id`` partition of the table at ``path``.

    Returns the path. Only that partition is replaced.
    """
    out = df.withColumn("run_id", F.lit(run_id).cast("long"))
    if fmt == "csv":
        out = _csv_safe(out)
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
    if fmt == "csv":
        w.option("header", True).option("escape", '"').csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)
    return path


def write_cleaned(df: DataFrame, folder: str, run_id: int) -> dict[str, str]:
    """Cleaned rows as Parquet and as CSV under ``folder``, partition ``run_id``."""
    base = folder.rstrip("/")
    return {
        "parquet": write_run_partition(df, f"{base}/cleaned_parquet", run_id, "parquet"),
        "csv": write_run_partition(df, f"{base}/cleaned_csv", run_id, "csv"),
    }


def write_results(df: DataFrame, folder: str, name: str, run_id: int) -> str:
    """A result table (profile, assessment or cleaning statistics) as JSON lines."""
    return write_run_partition(df, f"{folder.rstrip('/')}/{name}", run_id, "json")
