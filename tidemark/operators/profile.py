"""Profiling of the flat event table: structure, columns, distributions.

Column profiles unpivot the table once into ``(column, value)`` rows and
aggregate them with map-side combining; per-column top-k lists use a window
with a row limit, which Spark trims inside each partition before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions.expressions import (
    MICROS_PER_DAY,
    is_missing,
    micros_between,
    nan_to_null,
    parse_event_time,
    pct,
    round_half,
    utc_date,
)
from tidemark.functions.frames import attach_scalars, first_k_values, one_row
from tidemark.functions.ranking import desc, exact_quantiles, global_rank
from tidemark.operators.assess import as_instant

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, _NUMERIC):
        return "numeric"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    return "other"


def profile_structure(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type, kind, table row count and UTF-8 bytes of text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, f in enumerate(df.schema.fields):
        dt = f.dataType
        if isinstance(dt, T.StringType):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0)).cast("long").alias(f"_b{i}"))
            b = F.col(f"_b{i}")
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType):
            per_row = F.aggregate(F.col(f.name), F.lit(0).cast("long"),
                                  lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)).cast("long"))
            aggs.append(F.coalesce(F.sum(per_row), F.lit(0)).cast("long").alias(f"_b{i}"))
            b = F.col(f"_b{i}")
        else:
            b = F.lit(None).cast("long")
        entries.append(F.struct(F.lit(f.name).alias("column"), F.lit(dt.simpleString()).alias("type"),
                                F.lit(_kind(dt)).alias("kind"), b.alias("bytes")))
    one = df.agg(*aggs)
    return one.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries))).select(
        "column", "type", "kind", "rows", "bytes")


def as_value_text(df: DataFrame, name: str) -> Column:
    """A column's value as comparable text: NaN becomes null, lists become JSON."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        c = nan_to_null(c) + F.lit(0.0)  # so that -0.0 is 0.0
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def unpivot_values(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``(column, value)`` rows, one per cell, with values as text (NaN is null)."""
    columns = list(columns or df.columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), as_value_text(df, c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(cells))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: null and distinct counts, also as percentages of all rows."""
    rows = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = unpivot_values(df).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count_if(F.col("value").isNotNull()).alias("distinct"),
    )
    names = rows.select(F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column"))
    per_col = names.join(per_col, "column", "left").fillna(0, ["nulls", "distinct"])
    res = attach_scalars(per_col, rows)
    return res.select(
        "column", "nulls", "distinct",
        pct(F.col("nulls"), F.col("_n")).alias("null_pct"),
        pct(F.col("distinct"), F.col("_n")).alias("distinct_pct"),
    )


def profile_text(df: DataFrame, top: int = 3, first: int = 5) -> DataFrame:
    """Per text column: length range and mean, most frequent values, first values."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = unpivot_values(df, cols, keep=["ord"]).filter(F.col("value").isNotNull())
    lengths = cells.groupBy("column").agg(
        F.min(F.length("value")).cast("int").alias("min_len"),
        round_half(F.avg(F.length("value")), 2).alias("mean_len"),
        F.max(F.length("value")).cast("int").alias("max_len"),
    )
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.min("ord").alias("f"))
    w_top = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("f"))
    top_k = (
        counts.withColumn("_r", F.row_number().over(w_top)).filter(F.col("_r") <= top)
        .groupBy("column").agg(F.array_sort(F.collect_list(F.struct("_r", "value"))).alias("_t"))
        .select("column", F.transform("_t", lambda s: s["value"]).alias("top3"))
    )
    w_first = Window.partitionBy("column").orderBy("ord")
    first_k = (
        cells.withColumn("_r", F.row_number().over(w_first)).filter(F.col("_r") <= first)
        .groupBy("column").agg(F.array_sort(F.collect_list(F.struct("_r", "value"))).alias("_t"))
        .select("column", F.transform("_t", lambda s: s["value"]).alias("first5"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (
        names.join(lengths, "column", "left").join(top_k, "column", "left").join(first_k, "column", "left")
        .select("column", "min_len", "mean_len", "max_len",
                F.coalesce("top3", F.array().cast("array<string>")).alias("top3"),
                F.coalesce("first5", F.array().cast("array<string>")).alias("first5"))
    )


def profile_numeric(df: DataFrame) -> DataFrame:
    """Per floating-point column: range, exact quartiles, zero and negative counts,
    mean and sample deviation."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c)).cast("double").alias("v")) for c in cols
    ]))).filter(F.col("v").isNotNull())
    stats = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.count_if(F.col("v") == 0).alias("zeros"), F.count_if(F.col("v") < 0).alias("negatives"),
        round_half(F.avg("v"), 4).alias("mean"), round_half(F.stddev_samp("v"), 4).alias("stddev"),
    )
    q = exact_quantiles(cells, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["column"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(stats, "column", "left").join(q, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "min", "max", "q1", "median", "q3",
        F.coalesce("zeros", F.lit(0)).cast("long").alias("zeros"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"), "mean", "stddev")


def approx_column_profile(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000,
                          quantile_column: str = "confidence") -> DataFrame:
    """Approximate distinct counts per column (HyperLogLog++) and approximate
    quartiles of one numeric column, in a single pass with no shuffle of rows."""
    aggs = [F.approx_count_distinct(as_value_text(df, c), rsd).alias(f"_d{i}") for i, c in enumerate(df.columns)]
    qc = nan_to_null(F.col(quantile_column)).cast("double")
    aggs.append(F.percentile_approx(qc, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("long").alias("distinct"),
                 *([F.col("_q")[k].alias(n) for k, n in enumerate(["q1", "median", "q3"])] if c == quantile_column
                   else [F.lit(None).cast("double").alias(n) for n in ["q1", "median", "q3"]]))
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def _value_ranking(df: DataFrame, column: str, alias: str, top: int, flag: str) -> DataFrame:
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("events"), F.min("ord").alias("_first"))
    )
    ranked = global_rank(counts, [desc("events"), F.col("_first")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).withColumn(flag, F.col("rank") <= top)


def category_distribution(df: DataFrame, column: str = "category", top: int = 5, singles: int = 10) -> DataFrame:
    """Count per raw category with rank, top-5 flag and the first categories seen once."""
    r = _value_ranking(df, column, "category", top, "top5")
    single_rank = (
        r.filter(F.col("events") == 1)
        .withColumn("_sr", F.row_number().over(Window.orderBy("_first")))
        .filter(F.col("_sr") <= singles).select("category", F.lit(True).alias("_listed"))
    )
    return r.join(single_rank, "category", "left").select(
        "category", "events", "rank", "top5", F.coalesce("_listed", F.lit(False)).alias("singleton_listed"))


def company_coverage(df: DataFrame, column: str = "company_name", top: int = 10) -> DataFrame:
    """Events per company name with rank and top-10 flag."""
    return _value_ranking(df, column, "company_name", top, "top10").select("company_name", "events", "rank", "top10")


def geographic_distribution(df: DataFrame, column: str = "location", top: int = 20) -> DataFrame:
    """Events per raw location with rank, top-20 flag and the missing-location share."""
    r = _value_ranking(df, column, "location", top, "top20")
    missing = df.agg(pct(F.count_if(F.col(column).isNull()), F.count(F.lit(1))).alias("missing_pct"))
    return attach_scalars(r, missing).select("location", "events", "rank", "top20", "missing_pct")


def confidence_distribution(df: DataFrame, column: str = "confidence") -> DataFrame:
    """Mean, median, deviation, three tiers and five bins of confidence."""
    v = df.select(nan_to_null(F.col(column)).cast("double").alias("v")).filter(F.col("v").isNotNull())
    c = F.col("v")
    stats = v.agg(
        round_half(F.avg(c), 4).alias("mean"), round_half(F.stddev_samp(c), 4).alias("stddev"),
        F.count_if(c >= 0.9).alias("high"), F.count_if((c >= 0.7) & (c < 0.9)).alias("medium"),
        F.count_if(c < 0.7).alias("low"),
        F.count_if(c < 0.6).alias("bin_lt_06"), F.count_if((c >= 0.6) & (c < 0.7)).alias("bin_06_07"),
        F.count_if((c >= 0.7) & (c < 0.8)).alias("bin_07_08"), F.count_if((c >= 0.8) & (c < 0.9)).alias("bin_08_09"),
        F.count_if(c >= 0.9).alias("bin_ge_09"),
    )
    med = exact_quantiles(v, "v", {"median": 0.5}).select(round_half("median", 4).alias("median"))
    return one_row(stats, med).select("mean", "median", "stddev", "high", "medium", "low",
                                      "bin_lt_06", "bin_06_07", "bin_07_08", "bin_08_09", "bin_ge_09")


def temporal_profile(df: DataFrame, as_of: datetime | None = None, column: str = "found_at") -> DataFrame:
    """Event counts per year and month of found time, with totals and recent counts."""
    a = as_instant(as_of)
    t = df.select(parse_event_time(column).alias("t")).filter(F.col("t").isNotNull())
    d = utc_date(F.col("t"))
    t = t.select("t", F.year(d).alias("year"), F.month(d).alias("month"))

    def recent(days: int) -> Column:
        return F.count_if(F.col("t") > F.timestamp_micros(F.unix_micros(a) - F.lit(days * MICROS_PER_DAY)))

    rolled = t.rollup("year", "month").agg(
        F.count(F.lit(1)).alias("events"), F.min("t").alias("_first"), F.max("t").alias("_last"),
        recent(30).alias("_r30"), recent(90).alias("_r90"), recent(365).alias("_r365"),
        F.grouping_id().alias("_g"),
    )
    total = F.col("_g") == 3
    return rolled.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "events",
        F.when(total, F.col("_first")).alias("first_found"), F.when(total, F.col("_last")).alias("last_found"),
        F.when(total, F.floor(micros_between("_last", "_first") / F.lit(MICROS_PER_DAY))).cast("long").alias("span_days"),
        F.when(total, F.col("_r30")).alias("last_30"), F.when(total, F.col("_r90")).alias("last_90"),
        F.when(total, F.col("_r365")).alias("last_365"),
    )


def financial_profile(df: DataFrame, column: str = "amount_normalized", top: int = 5) -> DataFrame:
    """Counts per financing type and, on the ``*ALL*`` row, sum, mean, median and
    the largest amounts."""
    v = df.select("ord", "company_name", "financing_type", nan_to_null(F.col(column)).cast("double").alias("amount_normalized")) \
        .filter(F.col("amount_normalized").isNotNull())
    per_type = v.groupBy("financing_type").agg(F.count(F.lit(1)).alias("events"))
    stats = v.agg(F.count(F.lit(1)).alias("events"), F.sum("amount_normalized").alias("sum"),
                  F.avg("amount_normalized").alias("mean"))
    med = exact_quantiles(v, "amount_normalized", {"median": 0.5})
    largest = first_k_values(v, F.struct("ord", "company_name", "financing_type", "amount_normalized"),
                             [-F.col("amount_normalized"), F.col("ord")], top, "largest5")
    all_row = one_row(stats, med, largest).select(F.lit("*ALL*").alias("financing_type"), "events", "sum", "mean",
                                                   "median", "largest5")
    schema = all_row.schema["largest5"].dataType
    others = per_type.select("financing_type", "events", F.lit(None).cast("double").alias("sum"),
                             F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("median"),
                             F.lit(None).cast(schema).alias("largest5"))
    return others.unionByName(all_row)


def quality_preview(df: DataFrame, first: int = 20) -> DataFrame:
    """Missing critical fields, surplus duplicates, out-of-range confidence and categories."""
    conf = nan_to_null(F.col("confidence")).cast("double")
    bad = conf.isNotNull() & ((conf < 0) | (conf > 1))
    fields = ["event_id", "summary", "category", "found_at", "confidence", "company_name"]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(f, df.schema[f].dataType)).alias(f"missing_{f}") for f in fields],
        (F.count_distinct("event_id") + F.max(F.when(F.col("event_id").isNull(), 1).otherwise(0))).alias("_gid"),
        (F.count_distinct("summary") + F.max(F.when(F.col("summary").isNull(), 1).otherwise(0))).alias("_gsum"),
        F.count_if(bad).alias("bad_conf"), F.min(F.when(bad, conf)).alias("bad_min"),
        F.max(F.when(bad, conf)).alias("bad_max"), F.count_distinct("category").alias("categories"),
    )
    cats = df.filter(F.col("category").isNotNull()).groupBy("category").agg(F.min("ord").alias("_f"))
    firsts = first_k_values(cats, F.col("category"), [F.col("_f")], first, "first20")
    j = one_row(stats, firsts)
    dup_ids = F.coalesce(F.col("_rows") - F.col("_gid"), F.lit(0))
    dup_sum = F.coalesce(F.col("_rows") - F.col("_gsum"), F.lit(0))
    return j.select(
        *[f"missing_{f}" for f in fields],
        dup_ids.cast("long").alias("dup_ids"), pct(dup_ids, F.col("_rows")).alias("dup_id_pct"),
        dup_sum.cast("long").alias("dup_summaries"),
        "bad_conf", pct(F.col("bad_conf"), F.col("_rows")).alias("bad_conf_pct"), "bad_min", "bad_max",
        "categories", "first20",
    )


def example_records(df: DataFrame) -> DataFrame:
    """First high-confidence, first low-confidence and first incomplete row."""
    conf = nan_to_null(F.col("confidence")).cast("double")
    summary_cut = F.when(F.length("summary") <= 100, F.col("summary")).otherwise(
        F.concat(F.substring("summary", 1, 100), F.lit("...")))
    row = F.struct(F.col("ord"), F.col("event_id"), summary_cut.alias("summary_cut"), F.col("category"),
                   conf.alias("confidence"), F.col("company_name"))
    conds = [("high", conf >= 0.9), ("low", conf < 0.7),
             ("missing", F.col("summary").isNull() | F.col("company_name").isNull() | F.col("category").isNull())]
    one = df.agg(*[F.min_by(row, F.when(c, F.col("ord"))).alias(k) for k, c in conds])
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("r")) for k, _ in conds])
    return one.select(F.inline(entries)).filter(F.col("r").isNotNull()).select(
        "kind", "r.ord", "r.event_id", "r.summary_cut", "r.category", "r.confidence", "r.company_name")


def event_breakdown(df: DataFrame) -> DataFrame:
    """Events, companies and mean confidence at every level of category, location and month of the found time.

    ``by_category``, ``by_location`` and ``by_month`` say which columns a row is for;
    the others are null in it, and so is a missing value, which forms a group of its own.
    An empty table has no rows. All levels come from one pass over the table.
    """
    levels = ["category", "location", "month"]
    rows = df.select("category", "location", F.trunc(utc_date(parse_event_time("found_at")), "month").alias("month"), "company_id",
                     nan_to_null("confidence").alias("confidence"))
    return rows.cube(*levels).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in levels], F.count("*").alias("events"), F.count_distinct("company_id").alias("companies"),
        F.avg("confidence").alias("mean_confidence")).select(*[f"by_{c}" for c in levels], *levels, "events", "companies", "mean_confidence").where("events > 0")
