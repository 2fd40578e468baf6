"""Distributed ranking and exact quantiles.

A rank over a whole table or an exact median must not funnel every row into
one task. Both helpers sort once with a range-partitioned ``orderBy``, number
rows inside each sorted partition, and add each partition's offset from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33


def desc(c: str | Column) -> tuple[Column, bool]:
    """Mark a rank key as descending (nulls last)."""
    return (F.col(c) if isinstance(c, str) else c, True)


def global_rank(df: DataFrame, order: Sequence[Column | tuple[Column, bool]], name: str = "rank",
                checkpoint: bool = True) -> DataFrame:
    """``df`` with ``name``: 1-based position of each row under ``order``.

    ``order`` lists key expressions, ascending with nulls first unless wrapped
    by :func:`desc`. It must be a total order (end it with a unique key) for a
    stable result. The sorted, numbered rows are checkpointed so that both
    uses of the partition numbering see the same partitions.
    """
    exprs = [o[0] if isinstance(o, tuple) else o for o in order]
    keys = [
        F.col(f"_o{i}").desc_nulls_last() if isinstance(o, tuple) and o[1] else F.col(f"_o{i}").asc_nulls_first()
        for i, o in enumerate(order)
    ]
    numbered = (
        df.select("*", *[e.alias(f"_o{i}") for i, e in enumerate(exprs)])
        .orderBy(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop(*[f"_o{i}" for i in range(len(order))])
    )
    if checkpoint:
        numbered = numbered.checkpoint(eager=True)
    parts = (
        numbered.select(F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_pid"))
        .groupBy("_pid").count()
    )
    # One row per partition: the window below sees only a handful of rows.
    offsets = parts.select(
        "_pid",
        (F.sum("count").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        numbered.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("long"))
        .drop("_pid", "_off", "_mid")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``by`` group, exactly.

    Null and NaN values are ignored. Returns ``by`` columns plus one column per
    entry of ``probs``; groups without values are absent. Interpolation
    follows the usual linear rule: position ``(n - 1) q`` between the two
    neighbouring order statistics.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    ranked = global_rank(vals, [*[F.col(b) for b in by], F.col("_v")], "_r")
    groups = ranked.groupBy(*by).agg(F.min("_r").alias("_start"), F.count(F.lit(1)).alias("_n"))
    need = []
    for name, q in probs.items():
        pos = (F.col("_n") - 1) * F.lit(q)
        need.append(
            groups.select(
                *by,
                F.lit(name).alias("_q"),
                (F.col("_start") + F.floor(pos)).cast("long").alias("_lo"),
                (F.col("_start") + F.least(F.floor(pos) + 1, F.col("_n") - 1)).cast("long").alias("_hi"),
                (pos - F.floor(pos)).alias("_t"),
            )
        )
    wanted = need[0]
    for n in need[1:]:
        wanted = wanted.unionByName(n)
    lo = ranked.select(F.col("_r").alias("_lo"), F.col("_v").alias("_a"))
    hi = ranked.select(F.col("_r").alias("_hi"), F.col("_v").alias("_b"))
    picked = wanted.join(lo, "_lo").join(hi, "_hi")
    t = F.col("_t")
    diff = F.col("_b") - F.col("_a")
    interp = F.when(t >= 0.5, F.col("_b") - diff * (F.lit(1.0) - t)).otherwise(F.col("_a") + diff * t)
    out = picked.select(*by, "_q", interp.alias("_x"))
    if not by:
        out = out.withColumn("_g", F.lit(0))
        keys = ["_g"]
    else:
        keys = by
    res = out.groupBy(*keys).pivot("_q", list(probs)).agg(F.first("_x"))
    return res.drop("_g") if not by else res
