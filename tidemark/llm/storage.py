"""Tables written once and read again between the steps of an operator."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def scratch_path(spark) -> str:
    """A new path in the folder that the whole cluster shares."""
    return f"{shared_dir(spark)}/tidemark-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps before.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int, weight: Column | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else left to a shuffled join.

    ``df`` should be stored, since it is counted here. Its rows must be narrow; where a
    row can be long, ``weight`` says how many narrow ones it counts for.
    """
    few = df.limit(rows + 1).count() <= rows
    if few and weight is not None:
        few = (df.agg(F.sum(weight)).first()[0] or 0) <= rows
    return F.broadcast(df) if few else df
