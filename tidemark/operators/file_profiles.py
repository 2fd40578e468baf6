"""Column profiles of every source file, stored as sketches that add up.

A profile holds exact counts, a sketch of the distinct values and, for numbers, one of
their distribution. Sketches of different files merge without their rows, so a new
file is profiled alone, and the profile of the whole table comes from the stored ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import is_missing, nan_to_null
from tidemark.operators.profile import as_value_text
from tidemark.sources.tables import read_stored

NUMBERS = ("confidence", "amount_normalized")
#: Sizes of the sketches: distinct counts err by 0.8% and ranks by 0.3%, as a standard error.
DISTINCT_BITS, RANK_SIZE = 14, 1000
_MOST_LISTED = 1000


def file_profiles(events: DataFrame, numbers: Sequence[str] = NUMBERS) -> DataFrame:
    """``source_file, column, rows, nulls, distinct_sketch, rank_sketch`` of each file and column, in one pass.

    NaN counts as null, empty text as a value. ``rank_sketch`` is null for columns other than ``numbers``.
    """
    value = lambda name: as_value_text(events, name)
    hashed = lambda name: F.when(value(name).isNotNull(), F.xxhash64(value(name)))  # sketches leave empty text out
    measures = [F.count("*").alias("rows")]
    entries = []
    for i, f in enumerate(events.schema.fields):
        ranks = f.name in numbers
        measures += [F.count_if(is_missing(f.name, f.dataType)).alias(f"nulls{i}"),
                     F.hll_sketch_agg(hashed(f.name), DISTINCT_BITS).alias(f"distinct{i}")]
        if ranks:
            measures.append(F.kll_sketch_agg_double(nan_to_null(F.col(f.name).cast("double")), RANK_SIZE).alias(f"ranks{i}"))
        entries.append(F.struct(F.lit(f.name).alias("column"), F.col(f"nulls{i}").alias("nulls"), F.col(f"distinct{i}").alias("distinct_sketch"),
                                (F.col(f"ranks{i}") if ranks else F.lit(None).cast("binary")).alias("rank_sketch")))
    return events.groupBy("source_file").agg(*measures).select("source_file", "rows", F.inline(F.array(*entries))).select(
        "source_file", "column", "rows", "nulls", "distinct_sketch", "rank_sketch")


def add_file_profiles(spark: SparkSession, events: DataFrame, store: str) -> None:
    """Profile the files of ``events`` that ``store`` does not hold yet, reading only their rows, and append the profiles."""
    names = events.select("source_file").where("source_file IS NOT NULL").distinct()
    held = read_stored(spark, store)
    if held is not None:
        names = names.join(held.select("source_file").distinct(), "source_file", "left_anti")
    new = [r.source_file for r in names.limit(_MOST_LISTED + 1).collect()]
    if len(new) > _MOST_LISTED:
        events = events.join(names, "source_file", "left_semi")
    elif new:
        events = events.where(F.col("source_file").isin(new))  # skips the stored rows of all other files
    else:
        return
    file_profiles(events).write.mode("append").parquet(store)


def merged_profile(profiles: DataFrame) -> DataFrame:
    """The profile of all files together, with a null ``source_file``."""
    return profiles.groupBy("column").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("rank_sketch").alias("rank_sketch")).select(F.lit(None).cast("string").alias("source_file"), "*")


def read_profiles(profiles: DataFrame, numbers: Sequence[str] = NUMBERS) -> DataFrame:
    """``source_file, column, rows, nulls, distinct, q1, median, q3``: what the sketches say."""
    known = F.col("column").isin(*numbers) & (F.col("rows") > F.col("nulls"))
    quantile = lambda share: F.when(known, F.kll_sketch_get_quantile_double(F.when(known, F.col("rank_sketch")), F.lit(share)))

    def distinct() -> Column:
        return F.least(F.hll_sketch_estimate("distinct_sketch"), F.col("rows") - F.col("nulls"))

    return profiles.select("source_file", "column", "rows", "nulls", distinct().alias("distinct"),
                           quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))


def profile_by_file(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    """Bring ``store`` up to date with the files of ``events``; returns each file's profile and that of all of them."""
    add_file_profiles(spark, events, store)
    held = read_stored(spark, store)
    held = file_profiles(events.where("false")) if held is None else held
    return read_profiles(held.unionByName(merged_profile(held)))
