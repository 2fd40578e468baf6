"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge single-row results into one row without a join.

    Each frame contributes its own columns; the union is folded with
    ``first(ignorenulls)``, so the merge is one tiny aggregate.
    """
    names: list[str] = []
    for f in frames:
        names.extend(c for c in f.columns if c not in names)
    tagged = [f.withColumn("_part", F.lit(i)) for i, f in enumerate(frames)]
    u = tagged[0]
    for f in tagged[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    # Every column comes from exactly one frame, so pick that frame's value
    # (which may itself be null) rather than the first non-null of all.
    owner = {}
    for i, f in enumerate(frames):
        for c in f.columns:
            owner.setdefault(c, i)
    return u.agg(*[F.max_by(F.col(c), F.when(F.col("_part") == owner[c], 1).otherwise(0)).alias(c) for c in names])


def first_k_values(df: DataFrame, value: str | Column, order: Sequence[Column], k: int, alias: str) -> DataFrame:
    """One row holding the first ``k`` values of ``df`` by ``order`` as an array.

    Uses a distributed top-k (each partition keeps k rows), so nothing but the
    k winners reaches one task.
    """
    v = F.col(value) if isinstance(value, str) else value
    keys = [F.col(f"_k{i}") for i in range(len(order))]
    top = df.select(*[o.alias(f"_k{i}") for i, o in enumerate(order)], v.alias("_v")).orderBy(*keys).limit(k)
    packed = F.array_sort(F.collect_list(F.struct(*keys, F.col("_v"))))
    return top.agg(F.transform(packed, lambda s: s["_v"]).alias(alias))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row result to every row of ``df``.

    The one-row side is broadcast, so ``df`` is not shuffled.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one").drop("_one")


def asc_nulls_first_key(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first()
