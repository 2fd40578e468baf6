"""Quality assessment of the flat event table: five scored dimensions.

Every function takes the flat event table (one row per event occurrence,
with an ``ord`` column giving row order) and returns a small result
DataFrame. Row-level rules are fused into single aggregates; only duplicate
groups, value counts and similarity candidates shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import rules
from tidemark.functions.expressions import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    double_text,
    is_missing,
    is_valid_uuid,
    micros_between,
    nan_to_null,
    parse_event_time,
    pct,
    round_half,
)
from tidemark.functions.frames import first_k_values, one_row
from tidemark.functions.minhash import with_signatures
from tidemark.functions.ranking import desc, exact_quantiles, global_rank
from tidemark.operators.simjoin import scored_pairs, similar_pairs
from tidemark.session import shared_dir

DEFAULT_AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)


def as_instant(as_of: datetime | None) -> Column:
    a = as_of or DEFAULT_AS_OF
    if a.tzinfo is None:
        a = a.replace(tzinfo=timezone.utc)
    micros = int(a.timestamp()) * 1_000_000 + a.microsecond
    return F.timestamp_micros(F.lit(micros))


def _dtype(df: DataFrame, c: str) -> T.DataType:
    return df.schema[c].dataType


# ---------------------------------------------------------------- completeness

def completeness_rates(df: DataFrame, critical: Sequence[str] = rules.CRITICAL_FIELDS,
                       optional: Sequence[str] = rules.OPTIONAL_FIELDS) -> DataFrame:
    """Per configured field present in ``df``: counts, unrounded ``rate`` and order ``idx``."""
    fields = [(f, "critical") for f in critical if f in df.columns] + \
             [(f, "optional") for f in optional if f in df.columns]
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(is_missing(f, _dtype(df, f))).alias(f"_m{i}") for i, (f, _) in enumerate(fields)]
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("idx"), F.lit(f).alias("field"), F.lit(tier).alias("tier"),
                 F.col(f"_m{i}").alias("missing"))
        for i, (f, tier) in enumerate(fields)
    ]
    if not entries:
        empty = "idx int, field string, tier string, total bigint, missing bigint, present bigint, rate double"
        return df.sparkSession.createDataFrame([], empty)
    long = one.select(F.col("_total").alias("total"), F.inline(F.array(*entries)))
    return long.select(
        "idx", "field", "tier", "total", "missing",
        (F.col("total") - F.col("missing")).alias("present"),
        F.try_divide((F.col("total") - F.col("missing")) * F.lit(100.0), F.col("total")).alias("rate"),
    )


def field_completeness(df: DataFrame, critical: Sequence[str] = rules.CRITICAL_FIELDS,
                       optional: Sequence[str] = rules.OPTIONAL_FIELDS,
                       critical_min: float = 95.0, optional_min: float = 70.0) -> DataFrame:
    """Per field: total, missing, present, percentage complete and pass flag."""
    r = completeness_rates(df, critical, optional)
    mark = F.when(F.col("tier") == "critical", F.lit(critical_min)).otherwise(F.lit(optional_min))
    return r.select("field", "tier", "total", "missing", "present",
                    round_half("rate", 2).alias("pct"), (F.col("rate") >= mark).alias("passes"))


def completeness_score(df: DataFrame, critical: Sequence[str] = rules.CRITICAL_FIELDS,
                       optional: Sequence[str] = rules.OPTIONAL_FIELDS,
                       critical_min: float = 95.0, optional_min: float = 70.0) -> DataFrame:
    """0.7 x mean critical rate + 0.3 x mean optional rate; passes on the critical mean."""
    r = completeness_rates(df, critical, optional)
    mark = F.when(F.col("tier") == "critical", F.lit(critical_min)).otherwise(F.lit(optional_min))
    r = r.withColumn("passes", F.col("rate") >= mark)
    crit = F.coalesce(F.avg(F.when(F.col("tier") == "critical", F.col("rate"))), F.lit(0.0))
    opt = F.coalesce(F.avg(F.when(F.col("tier") == "optional", F.col("rate"))), F.lit(0.0))
    failing = F.array_sort(F.collect_list(F.when(~F.col("passes"), F.struct("idx", "field"))))
    agg = r.agg(
        crit.alias("_c"), opt.alias("_o"), failing.alias("_f"),
        F.min_by("field", F.struct(F.col("rate"), F.col("idx"))).alias("worst"),
    )
    return agg.select(
        round_half(F.col("_c") * 0.7 + F.col("_o") * 0.3, 2).alias("score"),
        (F.col("_c") >= critical_min).alias("passes"),
        round_half("_c", 2).alias("critical_mean"),
        round_half("_o", 2).alias("optional_mean"),
        F.transform("_f", lambda s: s["field"]).alias("failing"),
        "worst",
    )


def critical_field_gate(df: DataFrame, critical: Sequence[str] = rules.CRITICAL_FIELDS,
                        minimum: float = 95.0) -> DataFrame:
    """Per critical field: rounded completeness and whether it reaches ``minimum``."""
    r = completeness_rates(df, critical, [])
    return r.select("field", round_half("rate", 2).alias("pct"), (round_half("rate", 2) >= minimum).alias("passes"))


MISSING_EXAMPLE_FIELDS = rules.CRITICAL_FIELDS + rules.OPTIONAL_FIELDS
_EXAMPLE_VALUES = ["event_id", "summary", "category", "found_at", "confidence"]


def missing_examples(df: DataFrame, fields: Sequence[str] = MISSING_EXAMPLE_FIELDS, limit: int = 5) -> DataFrame:
    """For the first ``limit`` fields with missing values: the first such row's id
    and its non-null values among the first five fields."""
    fields = [f for f in fields if f in df.columns]
    vals = [v for v in _EXAMPLE_VALUES if v in df.columns]

    def as_text(c: str) -> Column:
        col = F.col(c)
        if isinstance(_dtype(df, c), (T.DoubleType, T.FloatType)):
            col = nan_to_null(col)
        return col.cast("string")

    row = F.struct(F.col("ord"), *[as_text(v).alias(v) for v in vals], F.col("event_id").alias("_id"))
    aggs = [F.min_by(row, F.when(is_missing(f, _dtype(df, f)), F.col("ord"))).alias(f"_r{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(f).alias("field"), F.col(f"_r{i}").alias("r"))
                        for i, f in enumerate(fields)])
    present = F.slice(F.filter(entries, lambda e: e["r"].isNotNull()), 1, limit)
    out = one.select(F.inline(present))
    kv = F.array(*[F.struct(F.lit(v).alias("k"), F.col("r")[v].alias("v")) for v in vals])
    return out.select(
        "field",
        F.col("r.ord").alias("ord"),
        F.col("r._id").alias("event_id"),
        F.map_from_entries(F.filter(kv, lambda e: e["v"].isNotNull())).alias("values"),
    )


# ---------------------------------------------------------------- uniqueness

def _dup_stats(df: DataFrame, column: str) -> DataFrame:
    groups = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.min("ord").alias("first"))
    )
    stats = groups.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("members"),
        F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("_nonnull"),
    )
    top = first_k_values(groups.filter(F.col("n") > 1), F.col(column),
                         [-F.col("n"), F.col("first")], 5, "top5")
    return one_row(stats, top).select(
        F.lit(column).alias("column"), "members", "distinct",
        F.coalesce(pct(F.col("members"), F.col("_nonnull")), F.lit(0.0)).alias("pct"),
        "top5",
    )


def exact_duplicates(df: DataFrame, columns: Sequence[str] = ("event_id", "summary")) -> DataFrame:
    """Per column: members of repeated values, distinct values, percentage and top 5."""
    out = None
    for c in columns:
        if c not in df.columns:
            continue
        part = _dup_stats(df, c)
        out = part if out is None else out.unionByName(part)
    return out


def composite_duplicates(df: DataFrame, columns: Sequence[str] = ("company_name", "category", "effective_date"),
                         top: int = 5) -> DataFrame:
    """Groups repeated on ``columns`` (null equals null), with members, an MD5
    label of the pipe-joined values and a rank."""
    cols = list(columns)
    groups = (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("members"), F.min("ord").alias("_first"))
        .filter(F.col("members") > 1)
    )
    label = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols]))
    ranked = global_rank(groups, [desc("members"), F.col("_first")], "rank")
    return ranked.select(*cols, "members", label.alias("label"), F.col("rank").cast("int"),
                         (F.col("rank") <= top).alias("top5"))


def uniqueness_score(df: DataFrame, max_rate: float = 1.0) -> DataFrame:
    """100 minus the larger duplicate-member rate of event id and summary."""
    d = exact_duplicates(df, ["event_id", "summary"])
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    m = d.agg(
        F.coalesce(F.max(F.when(F.col("column") == "event_id", F.col("members"))), F.lit(0)).alias("mi"),
        F.coalesce(F.max(F.when(F.col("column") == "summary", F.col("members"))), F.lit(0)).alias("ms"),
    )
    j = one_row(rows, m)
    rate = F.coalesce(F.try_divide(F.greatest("mi", "ms") * F.lit(100.0), F.col("rows")), F.lit(0.0))
    worst = (F.when((F.col("mi") >= F.col("ms")) & (F.col("mi") > 0), F.lit("event_id"))
             .when(F.col("ms") > F.col("mi"), F.lit("summary")).otherwise(F.lit("none")))
    return j.select(
        round_half(F.greatest(F.lit(0.0), F.lit(100.0) - rate), 2).alias("score"),
        (rate <= max_rate).alias("passes"),
        rate.alias("rate"),
        worst.alias("worst"),
    )


def fuzzy_duplicates(df: DataFrame, column: str = "summary", threshold: float = 0.85, within: Sequence[str] = ()) -> DataFrame:
    """Pairs of distinct values with ``sim >= threshold``, the earlier value first.

    Only values of rows that agree in the ``within`` columns are compared; rows
    where one of these is null are left out.
    """
    within = list(within)
    values = (
        df.dropna(subset=[*within, column])
        .groupBy(*within, F.col(column).alias("value")).agg(F.min("ord").alias("ord"))
        .withColumn("id", F.col("ord"))
    )
    pairs = similar_pairs(values, threshold, block=within)
    return pairs.select(*within, "value_a", "value_b", round_half("similarity", 3).alias("similarity"))


def approx_fuzzy_duplicates(df: DataFrame, column: str = "summary", threshold: float = 0.85,
                            rows_per_band: int = 4, shingle: int = 3, most_bits: int = 44) -> DataFrame:
    """Near-duplicate pairs found by MinHash banding, then verified exactly.

    Values are shingled into character 3-grams and summarised by 128 min-hashes
    in bands of ``rows_per_band``; values sharing a band are candidates, unless
    more than ``most_bits`` of their 128 signature bits differ. Each candidate is
    scored with the exact ``sim``, so every returned pair is a true pair; pairs
    whose shingle sets are far apart may be missed.
    """
    values = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.min("ord").alias("ord"))
    shared_dir(df.sparkSession)
    signed = with_signatures(values, rows_per_band, shingle).checkpoint(eager=True)
    side = lambda x: signed.select(F.posexplode("bands").alias("band", "sig"), *[F.col(c).alias(f"{c}_{x}") for c in ("ord", "low", "high")])
    differ = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    cands = side("a").join(side("b"), ["band", "sig"]).filter((F.col("ord_a") < F.col("ord_b")) & (differ <= most_bits)).select("ord_a", "ord_b").distinct()
    text = lambda x: signed.select(F.col("ord").alias(f"ord_{x}"), F.col("value").alias(f"value_{x}"))
    scored = scored_pairs(cands.join(text("a"), "ord_a").join(text("b"), "ord_b"), threshold)
    return scored.select("value_a", "value_b", round_half("similarity", 3).alias("similarity"))


# ---------------------------------------------------------------- validity

def _check(df: DataFrame, checked: Column, valid: Column, example: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """One-row check result: checked, valid, invalid, pct and the first 5 invalid examples."""
    extra = extra or {}
    stats = df.agg(
        F.count_if(checked).alias("checked"),
        F.count_if(checked & valid).alias("valid"),
        *[v.alias(k) for k, v in extra.items()],
    )
    bad = df.filter(checked & ~valid)
    ex = first_k_values(bad, example, [F.col("ord")], 5, "examples")
    return one_row(stats, ex).select(
        "checked", "valid", (F.col("checked") - F.col("valid")).alias("invalid"),
        F.coalesce(pct(F.col("valid"), F.col("checked")), F.lit(0.0)).alias("pct"),
        "examples", *extra.keys(),
    )


def validate_uuid(df: DataFrame, column: str = "event_id") -> DataFrame:
    c = F.col(column)
    return _check(df, c.isNotNull(), F.coalesce(is_valid_uuid(c), F.lit(False)), c)


def validate_range(df: DataFrame, column: str = "confidence", low: float = 0.0, high: float = 1.0) -> DataFrame:
    c = F.col(column).cast("double")
    checked = c.isNotNull() & ~F.isnan(c)
    return _check(df, checked, c.between(low, high), double_text(c),
                  {"below": F.count_if(checked & (c < low)), "above": F.count_if(checked & (c > high))})


def validate_timestamps(df: DataFrame, column: str = "found_at") -> DataFrame:
    c = F.col(column)
    return _check(df, c.isNotNull(), parse_event_time(c).isNotNull(), c)


def validate_amounts(df: DataFrame, column: str = "amount_normalized") -> DataFrame:
    """Counts of valid and negative amounts; no row if the table has no such column."""
    if column not in df.columns:
        return validate_amounts(df.withColumn(column, F.lit(None).cast("double")), column).where("false")
    c = F.col(column).cast("double")
    checked = c.isNotNull() & ~F.isnan(c)
    return _check(df, checked, c >= 0, double_text(c), {"negatives": F.count_if(checked & (c < 0))})


def validate_domain(df: DataFrame, column: str = "category",
                    allowed: Sequence[str] = rules.STANDARD_CATEGORIES) -> DataFrame:
    """Per distinct non-null value: count and whether it is a standard name."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("events"))
        .withColumn("standard", F.col("value").isin(list(allowed)))
    )


def validity_checks(df: DataFrame) -> DataFrame:
    """Long table of validity checks: check, idx, pct, invalid."""
    parts = []
    if "event_id" in df.columns:
        parts.append(validate_uuid(df).select(F.lit("uuid").alias("check"), F.lit(0).alias("idx"), "pct", "invalid"))
    if "confidence" in df.columns:
        parts.append(validate_range(df).select(F.lit("confidence").alias("check"), F.lit(1).alias("idx"), "pct", "invalid"))
    if "found_at" in df.columns:
        parts.append(validate_timestamps(df).select(F.lit("found_at").alias("check"), F.lit(2).alias("idx"), "pct", "invalid"))
    if "category" in df.columns:
        dom = validate_domain(df).agg(
            F.coalesce(F.sum("events"), F.lit(0)).alias("n"),
            F.coalesce(F.sum(F.when(F.col("standard"), F.col("events"))), F.lit(0)).alias("v"))
        parts.append(dom.select(F.lit("category").alias("check"), F.lit(3).alias("idx"),
                                F.coalesce(pct(F.col("v"), F.col("n")), F.lit(0.0)).alias("pct"),
                                (F.col("n") - F.col("v")).alias("invalid")))
    parts.append(validate_amounts(df).select(F.lit("amount").alias("check"), F.lit(4).alias("idx"), "pct", "invalid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validity_score(df: DataFrame, minimum: float = 95.0) -> DataFrame:
    """Plain mean of the rounded check percentages, pooled invalid count, worst check."""
    c = validity_checks(df)
    agg = c.agg(
        F.avg("pct").alias("_m"),
        F.sum("invalid").cast("long").alias("invalid"),
        F.min_by("check", F.struct("pct", "idx")).alias("_w"),
        F.min("pct").alias("_minp"),
    )
    return agg.select(
        round_half("_m", 2).alias("score"), (round_half("_m", 2) >= minimum).alias("passes"), "invalid",
        F.when(F.col("_minp") < 100.0, F.col("_w")).alias("worst"),
    )


# ---------------------------------------------------------------- consistency

def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("freq"), F.min("ord").alias("first"))
    )


def _variants(counts: DataFrame, value: Column, low: float) -> DataFrame:
    shared_dir(counts.sparkSession)
    items = counts.checkpoint(eager=True).select(
        F.col("first").alias("id"),
        F.struct((-F.col("freq")).alias("f"), F.col("first").alias("o")).alias("ord"),
        value.alias("value"), "raw", "freq",
    )
    pairs = similar_pairs(items, low, upper=1.0)
    a = items.select(F.col("id").alias("id_a"), F.col("raw").alias("raw_a"), F.col("freq").alias("freq_a"))
    b = items.select(F.col("id").alias("id_b"), F.col("raw").alias("raw_b"), F.col("freq").alias("freq_b"))
    return pairs.join(a, "id_a").join(b, "id_b").select(
        F.col("raw_a").alias("value_a"), F.col("raw_b").alias("value_b"),
        round_half("similarity", 3).alias("similarity"), "freq_a", "freq_b",
    )


def category_variants(df: DataFrame, column: str = "category", threshold: float = 0.7) -> DataFrame:
    """Near-identical category spellings (threshold <= sim < 1), more frequent first."""
    c = _value_counts(df, column)
    return _variants(c, F.col("raw"), threshold)


def location_variants(df: DataFrame, column: str = "location", threshold: float = 0.8) -> DataFrame:
    """Near-identical location spellings (threshold <= sim < 1), more frequent first."""
    c = _value_counts(df, column)
    return _variants(c, F.col("raw"), threshold)


def strip_legal_suffixes(c: Column, suffixes: Sequence[str] = rules.VARIANT_SUFFIXES) -> Column:
    """Remove each suffix where a word boundary follows it (so a final ``Inc.``
    stays, as a word boundary needs a word character after the dot), then trim."""
    import re

    for s in suffixes:
        c = F.regexp_replace(c, r"(?iU)\b" + re.escape(s) + r"\b", "")
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def company_variants(df: DataFrame, column: str = "company_name", threshold: float = 0.85) -> DataFrame:
    """Near-identical company names after stripping legal suffixes."""
    c = _value_counts(df, column)
    return _variants(c, strip_legal_suffixes(F.col("raw")), threshold)


def _amount_format_counts(column: str) -> dict[str, Column]:
    """Counts of non-null amount texts and of those in each of five overlapping formats."""
    s = F.col(column).cast("string")
    nn = s.isNotNull()
    return {
        "nonnull": F.count_if(nn),
        "currency": F.count_if(nn & s.rlike(r"[$€£]")),
        "comma": F.count_if(nn & s.contains(",")),
        "decimal": F.count_if(nn & (F.regexp_count(s, F.lit(r"\.")) == 1)),
        "letter_e": F.count_if(nn & s.rlike("[eE]")),
        "digits_only": F.count_if(nn & F.regexp_replace(s, r"[,.]", "").rlike(r"(?U)^\d+$")),
    }


def _amount_format_score() -> Column:
    """The share of the most frequent format among the counts of :func:`_amount_format_counts`."""
    best = F.greatest("currency", "comma", "decimal", "letter_e", "digits_only")
    return F.coalesce(pct(best, F.col("nonnull")), F.lit(0.0))


def amount_formats(df: DataFrame, column: str = "amount") -> DataFrame:
    """Five overlapping format counts of raw amount text and a consistency score."""
    agg = df.agg(*[n.alias(k) for k, n in _amount_format_counts(column).items()])
    return agg.select("*", _amount_format_score().alias("score"))


def consistency_areas(df: DataFrame) -> DataFrame:
    """Long table of consistency areas: area, idx, score, pairs."""
    parts = []
    specs = [("category", "category", 0, 5.0, category_variants),
             ("location", "location", 1, 3.0, location_variants),
             ("company", "company_name", 2, 2.0, company_variants)]
    for area, col, idx, pen, fn in specs:
        if col not in df.columns:
            continue
        cnt = fn(df).agg(F.count(F.lit(1)).alias("pairs"))
        parts.append(cnt.select(F.lit(area).alias("area"), F.lit(idx).alias("idx"),
                                F.greatest(F.lit(0.0), F.lit(100.0) - F.col("pairs") * pen).alias("score"), "pairs"))
    if "amount" in df.columns:
        parts.append(amount_formats(df).select(F.lit("amount").alias("area"), F.lit(3).alias("idx"), "score",
                                               F.lit(0).cast("long").alias("pairs")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consistency_score(df: DataFrame, minimum: float = 95.0) -> DataFrame:
    """Mean of category, location, company and amount-format scores."""
    a = consistency_areas(df)
    agg = a.agg(
        F.avg("score").alias("_m"), F.sum("pairs").cast("long").alias("total_pairs"),
        F.min_by("area", F.struct("score", "idx")).alias("worst"),
        F.count_if(F.col("score") < 90).cast("int").alias("below_90"),
    )
    return agg.select(round_half("_m", 2).alias("score"), (round_half("_m", 2) >= minimum).alias("passes"),
                      "total_pairs", "worst", "below_90")


# ---------------------------------------------------------------- timeliness

def detection_lag(df: DataFrame, found: str = "found_at", published: str = "article_published_at") -> DataFrame:
    """Hours from publication to detection: summary statistics and buckets."""
    lag = (micros_between(parse_event_time(found), parse_event_time(published)) / F.lit(float(MICROS_PER_HOUR)))
    lags = df.select(lag.alias("lag")).filter(F.col("lag").isNotNull())
    stats = lags.agg(
        F.count(F.lit(1)).alias("rows"), F.avg("lag").alias("mean"), F.min("lag").alias("min"), F.max("lag").alias("max"),
        F.count_if(F.col("lag") <= 1).alias("le_1"),
        F.count_if((F.col("lag") > 1) & (F.col("lag") <= 24)).alias("h1_24"),
        F.count_if((F.col("lag") > 24) & (F.col("lag") <= 168)).alias("h24_168"),
        F.count_if(F.col("lag") > 168).alias("gt_168"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )
    med = exact_quantiles(lags, "lag", {"median": 0.5})
    return one_row(stats, med).select("rows", "mean", "median", "min", "max", "le_1", "h1_24", "h24_168", "gt_168", "negative")


def data_freshness(df: DataFrame, as_of: datetime | None = None, found: str = "found_at") -> DataFrame:
    """Whole-day ages of found times, cumulative age counts and the fresh share."""
    age = F.floor(micros_between(as_instant(as_of), parse_event_time(found)) / F.lit(MICROS_PER_DAY))
    ages = df.select(age.alias("age")).filter(F.col("age").isNotNull())
    stats = ages.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age") <= 7).alias("le_7"), F.count_if(F.col("age") <= 30).alias("le_30"),
        F.count_if(F.col("age") <= 90).alias("le_90"), F.count_if(F.col("age") <= 365).alias("le_365"),
        F.count_if(F.col("age") > 365).alias("gt_365"),
        F.min("age").cast("long").alias("min_age"), F.max("age").cast("long").alias("max_age"),
        round_half(F.avg("age"), 1).alias("mean_age"),
    )
    med = exact_quantiles(ages, "age", {"median": 0.5})
    return one_row(stats, med).select(
        "rows", "le_7", "le_30", "le_90", "le_365", "gt_365", "min_age", "max_age", "mean_age",
        F.col("median").cast("long").alias("median_age"),
        F.coalesce(pct(F.col("le_30"), F.col("rows")), F.lit(0.0)).alias("score"),
    )


def effective_date_split(df: DataFrame, as_of: datetime | None = None, column: str = "effective_date") -> DataFrame:
    """Counts of effective dates after and not after ``as_of``."""
    t = parse_event_time(column)
    a = as_instant(as_of)
    agg = df.agg(F.count_if(t > a).alias("future"), F.count_if(t <= a).alias("past"))
    return agg.select("future", "past", pct(F.col("future"), F.col("future") + F.col("past")).alias("future_pct"))


def timeliness_score(df: DataFrame, as_of: datetime | None = None, minimum: float = 80.0) -> DataFrame:
    """Mean of the freshness score and the share of lags within 24 hours."""
    fr = data_freshness(df, as_of).select(
        F.when(F.col("rows") > 0, F.col("score")).alias("_fresh"), F.col("max_age").alias("oldest"))
    lg = detection_lag(df).select(
        F.when(F.col("rows") > 0, (F.col("le_1") + F.col("h1_24")) * F.lit(100.0) / F.col("rows")).alias("_speed"),
        (F.col("gt_168") + F.col("h24_168")).alias("slow"), F.col("mean").alias("mean_lag"))
    j = one_row(fr, lg)
    n = F.when(F.col("_fresh").isNotNull(), 1).otherwise(0) + F.when(F.col("_speed").isNotNull(), 1).otherwise(0)
    total = F.coalesce(F.col("_fresh"), F.lit(0.0)) + F.coalesce(F.col("_speed"), F.lit(0.0))
    score = round_half(F.when(n > 0, total / n).otherwise(F.lit(50.0)), 2)
    return j.select(score.alias("score"), (score >= minimum).alias("passes"),
                    round_half(F.lit(100.0) - F.col("_fresh"), 2).alias("stale_pct"),
                    "oldest", "slow", "mean_lag")


# ---------------------------------------------------------------- scorecards

def _mean(values: list[Column]) -> Column:
    return sum(values[1:], values[0]) / float(len(values)) if values else F.lit(None).cast("double")


def _validity_rules(df: DataFrame) -> dict[str, tuple[Column, Column]]:
    """Per column that is checked: whether a row counts for the check, and whether it passes."""
    number = lambda c: F.col(c).cast("double")
    given = lambda c: number(c).isNotNull() & ~F.isnan(number(c))
    found = {
        "event_id": lambda c: (F.col(c).isNotNull(), is_valid_uuid(c)),
        "confidence": lambda c: (given(c), number(c).between(0.0, 1.0)),
        "found_at": lambda c: (F.col(c).isNotNull(), parse_event_time(c).isNotNull()),
        "category": lambda c: (F.col(c).isNotNull(), F.col(c).isin(rules.STANDARD_CATEGORIES)),
        "amount_normalized": lambda c: (given(c), number(c) >= 0),
    }
    return {c: rule(c) for c, rule in found.items() if c in df.columns}


# Per column whose spellings are compared: the least similarity of a variant pair, what a pair costs, and the text compared.
SPELLINGS = {
    "category": (0.7, 5.0, lambda c: c),
    "location": (0.8, 3.0, lambda c: c),
    "company_name": (0.85, 2.0, strip_legal_suffixes),
}


def scored_groups(df: DataFrame, within: Sequence[str] = (), as_of: datetime | None = None,
                  weights: dict[str, float] = rules.DIMENSION_WEIGHTS, areas: DataFrame | None = None) -> DataFrame:
    """Dimension scores of each group of rows that agree in ``within``, or of the whole table.

    Each group is scored as the score functions above score a table of its rows
    alone; nulls in ``within`` form a group. Returns the ``within`` columns,
    ``rows`` and ``scores``, an array of ``dimension, score, passes, weight``
    that ends with ``overall``.

    The table is read twice: one aggregate counts what rows tell by themselves,
    one shuffle counts the values of the columns that are compared across rows.
    For the whole table, ``areas`` can hold what :func:`consistency_areas` has found
    in it, so that its spellings are not compared again.
    """
    within = list(within)
    shared_dir(df.sparkSession)
    group = F.to_json(F.struct(*within)) if within else F.lit("all")
    keyed = df.withColumn("_group", group)

    # Repeated values, and spellings with their frequencies.
    compared = [c for c in ("event_id", "summary", *SPELLINGS) if c in df.columns]
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in compared]))
    spelled = F.col("field").isin(list(SPELLINGS))
    counts = (keyed.select("_group", "ord", value.alias("v")).where("v.value IS NOT NULL")
              .groupBy("_group", "v.field", "v.value").agg(F.count("*").alias("n"), F.min("ord").alias("first"))
              .where(spelled | (F.col("n") > 1))
              .select("_group", "field", F.when(spelled, F.col("value")).alias("value"), "n", "first").checkpoint(eager=True))
    found = [counts.where(~spelled).groupBy("_group", "field").agg(F.sum("n").alias("found"))]
    if areas is not None:
        found.append(areas.where(F.col("area") != "amount").select(
            F.lit("all").alias("_group"), F.when(F.col("area") == "company", "company_name").otherwise(F.col("area")).alias("field"), F.col("pairs").alias("found")))
    for c, (least, _, text) in SPELLINGS.items() if areas is None else ():
        items = counts.where(F.col("field") == c).select(
            "_group", F.col("first").alias("id"), F.struct((-F.col("n")).alias("f"), F.col("first").alias("o")).alias("ord"),
            text(F.col("value")).alias("value"))
        pairs = similar_pairs(items, least, block=["_group"], upper=1.0)
        found.append(pairs.groupBy("_group").agg(F.count("*").alias("found")).select("_group", F.lit(c).alias("field"), "found"))
    across = reduce(DataFrame.unionByName, found).groupBy("_group").agg(
        *[F.sum(F.when(F.col("field") == c, F.col("found"))).alias(f"_found_{c}") for c in ("event_id", "summary", *SPELLINGS)])

    tiers = [[f for f in fields if f in df.columns] for fields in (rules.CRITICAL_FIELDS, rules.OPTIONAL_FIELDS)]
    valid = _validity_rules(df)
    age = F.floor(micros_between(as_instant(as_of), parse_event_time("found_at")) / F.lit(MICROS_PER_DAY))
    lag = micros_between(parse_event_time("found_at"), parse_event_time("article_published_at"))
    measures = [
        F.count("*").alias("rows"),
        *[F.count_if(~is_missing(f, _dtype(df, f))).alias(f"_present_{f}") for f in dict.fromkeys(tiers[0] + tiers[1])],
        *[F.count_if(checked).alias(f"_checked_{c}") for c, (checked, _) in valid.items()],
        *[F.count_if(checked & passes).alias(f"_valid_{c}") for c, (checked, passes) in valid.items()],
        F.count(age).alias("_aged"), F.count_if(age <= 30).alias("_fresh"),
        F.count(lag).alias("_lagged"), F.count_if(lag <= 24 * MICROS_PER_HOUR).alias("_quick"),
        *([n.alias(k) for k, n in _amount_format_counts("amount").items()] if "amount" in df.columns else []),
    ]
    alone = keyed.groupBy("_group", *within).agg(*measures) if within else df.agg(*measures).withColumn("_group", F.lit("all"))
    both = alone.join(across, "_group", "left")

    rows, times = F.col("rows"), lambda c: F.coalesce(F.col(f"_found_{c}"), F.lit(0))
    share = lambda part, whole: F.try_divide(F.col(part) * F.lit(100.0), whole)
    critical, optional = [F.coalesce(_mean([share(f"_present_{f}", rows) for f in t]), F.lit(0.0)) for t in tiers]
    repeated = F.coalesce(F.try_divide(F.greatest(times("event_id"), times("summary")) * F.lit(100.0), rows), F.lit(0.0))
    validity = round_half(_mean([F.coalesce(pct(F.col(f"_valid_{c}"), F.col(f"_checked_{c}")), F.lit(0.0)) for c in valid]), 2)
    areas = [F.greatest(F.lit(0.0), F.lit(100.0) - times(c) * cost) for c, (_, cost, _) in SPELLINGS.items() if c in df.columns]
    consistency = round_half(_mean(areas + ([_amount_format_score()] if "amount" in df.columns else [])), 2)
    fresh, quick = pct(F.col("_fresh"), F.col("_aged")), share("_quick", F.col("_lagged"))
    timeliness = round_half(F.coalesce((fresh + quick) / 2, fresh, quick, F.lit(50.0)), 2)
    marks = rules.PASS_MARKS
    scores = {
        "completeness": (round_half(critical * 0.7 + optional * 0.3, 2), critical >= marks["completeness"]),
        "uniqueness": (round_half(F.greatest(F.lit(0.0), F.lit(100.0) - repeated), 2), repeated <= 100.0 - marks["uniqueness"]),
        "validity": (validity, validity >= marks["validity"]),
        "consistency": (consistency, consistency >= marks["consistency"]),
        "timeliness": (timeliness, timeliness >= marks["timeliness"]),
    }
    entry = lambda dimension, score, passes, weight: F.struct(
        F.lit(dimension).alias("dimension"), score.alias("score"), passes.alias("passes"), F.lit(float(weight)).alias("weight"))
    each = both.select(*within, "rows", F.array(*[entry(d, *scores[d], weights[d]) for d in scores]).alias("scores"))
    known = F.filter("scores", lambda s: s["score"].isNotNull())
    total = lambda x: F.aggregate(F.transform(known, x), F.lit(0.0), lambda a, b: a + b)
    overall = round_half(F.try_divide(total(lambda s: s["score"] * s["weight"]), total(lambda s: s["weight"])), 2)
    return each.withColumn("scores", F.concat("scores", F.array(entry("overall", overall, F.lit(None).cast("boolean"), 1.0))))


def quality_scorecard(df: DataFrame, as_of: datetime | None = None,
                      weights: dict[str, float] = rules.DIMENSION_WEIGHTS, areas: DataFrame | None = None) -> DataFrame:
    """Five dimension scores with pass flags and their weighted overall score."""
    return scored_groups(df, as_of=as_of, weights=weights, areas=areas).select(F.inline("scores"))


def quality_by_file(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The scores of :func:`quality_scorecard` for the rows of each source file alone."""
    scores = scored_groups(df, ["source_file"], as_of)
    return scores.select("source_file", "rows", *[F.col("scores")[i]["score"].alias(d) for i, d in enumerate([*rules.DIMENSIONS, "overall"])])


def quick_scorecard(df: DataFrame, as_of: datetime | None = None, assumed_consistency: float = 85.0,
                    fields: Sequence[str] = ("event_id", "summary", "category", "confidence", "company_name"),
                    weights: dict[str, float] = rules.DIMENSION_WEIGHTS) -> DataFrame:
    """A cheap after-load score from one pass over the table.

    Consistency is not measured here: ``assumed_consistency`` stands in for it.
    """
    fields = [f for f in fields if f in df.columns]
    conf = F.col("confidence").cast("double")
    found = parse_event_time("found_at")
    cutoff = F.timestamp_micros(F.unix_micros(as_instant(as_of)) - F.lit(30 * MICROS_PER_DAY))
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~is_missing(f, _dtype(df, f))).alias(f"_p{i}") for i, f in enumerate(fields)],
        F.count_distinct("event_id").alias("_dist"),
        F.count_if(conf.between(0.0, 1.0)).alias("_inrange"),
        F.count_if(F.col("event_id").isNotNull()).alias("_ids"),
        F.count_if(F.coalesce(is_valid_uuid("event_id"), F.lit(False))).alias("_valid_ids"),
        F.count_if(found.isNotNull()).alias("_parsed"),
        F.count_if(found > cutoff).alias("_recent"),
    )
    rows = F.col("rows")
    comp = sum((F.try_divide(F.col(f"_p{i}") * F.lit(100.0), rows) for i in range(len(fields))), F.lit(0.0)) / F.lit(float(len(fields)))
    uniq = F.lit(100.0) - F.try_divide((rows - F.col("_dist")) * F.lit(100.0), rows)
    id_share = F.when(F.col("_ids") > 0, F.col("_valid_ids") * F.lit(100.0) / F.col("_ids")).otherwise(F.lit(100.0))
    valid = (F.try_divide(F.col("_inrange") * F.lit(100.0), rows) + id_share) / 2.0
    timely = F.when(F.col("_parsed") > 0, F.col("_recent") * F.lit(100.0) / F.col("_parsed")).otherwise(F.lit(50.0))
    scored = agg.select(comp.alias("c"), uniq.alias("u"), valid.alias("v"), F.lit(float(assumed_consistency)).alias("k"),
                        timely.alias("t"))
    overall = (F.col("c") * weights["completeness"] + F.col("v") * weights["validity"] + F.col("u") * weights["uniqueness"]
               + F.col("k") * weights["consistency"] + F.col("t") * weights["timeliness"])
    return scored.select(
        round_half("c", 2).alias("completeness"), round_half("u", 2).alias("uniqueness"),
        round_half("v", 2).alias("validity"), round_half("k", 2).alias("consistency"),
        round_half("t", 2).alias("timeliness"), round_half(overall, 2).alias("overall"),
    )


def business_rules(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Checks on cleaned data: low-confidence share, negative amounts, very old events."""
    conf = nan_to_null(F.col("confidence").cast("double"))
    amt = nan_to_null(F.col("amount_normalized").cast("double"))
    found = F.col("found_at")
    if not isinstance(df.schema["found_at"].dataType, T.TimestampType):
        found = parse_event_time(found)
    age = F.floor(micros_between(as_instant(as_of), found) / F.lit(MICROS_PER_DAY))
    agg = df.agg(
        F.count_if(conf < 0.3).alias("low_conf"), F.count_if(conf >= 0.8).alias("high_conf"),
        round_half(F.avg(conf), 3).alias("mean_conf"), F.count(conf).alias("_nc"),
        F.count_if(amt < 0).alias("negatives"), F.count_if(amt == 0).alias("zeros"),
        F.count_if(age > 1095).alias("old"), F.count_if(age <= 365).alias("recent"),
        F.avg(age).alias("mean_age"), F.count(age).alias("_na"),
    )
    return agg.select(
        "low_conf", "high_conf", "mean_conf",
        F.coalesce(F.col("low_conf") < F.col("_nc") * 0.1, F.lit(True)).alias("conf_ok"),
        "negatives", "zeros", (F.col("negatives") == 0).alias("amount_ok"),
        "old", "recent", "mean_age",
        F.coalesce(F.col("old") < F.col("_na") * 0.05, F.lit(True)).alias("age_ok"),
    )


# ---------------------------------------------------------------- result SQL
# Plain SQL (DuckDB dialect) over the flat event table, registered as the view
# ``event_records``, stating what some of the checks above return. Tests run
# them next to the DataFrame operators and compare the results.

VALIDATE_RANGE_SQL = """
    WITH c AS (SELECT ord, confidence AS v FROM event_records WHERE confidence IS NOT NULL AND NOT isnan(confidence))
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE v BETWEEN 0 AND 1) AS valid,
           count(*) FILTER (WHERE NOT v BETWEEN 0 AND 1) AS invalid,
           coalesce(round(100.0 * count(*) FILTER (WHERE v BETWEEN 0 AND 1) / nullif(count(*), 0), 2), 0.0) AS pct,
           count(*) FILTER (WHERE v < 0) AS below,
           count(*) FILTER (WHERE v > 1) AS above
    FROM c
"""

VALIDATE_DOMAIN_SQL = """
    SELECT category AS value, count(*) AS events,
           category IN ('receives_award', 'recognized_as', 'launches', 'receives_financing', 'hires', 'announces',
                        'partners_with', 'acquires', 'expands', 'is_developing') AS standard
    FROM event_records WHERE category IS NOT NULL GROUP BY category
"""

AMOUNT_FORMATS_SQL = """
    SELECT count(amount) AS nonnull,
           count(*) FILTER (WHERE regexp_matches(amount, '[$€£]')) AS currency,
           count(*) FILTER (WHERE contains(amount, ',')) AS comma,
           count(*) FILTER (WHERE length(amount) - length(replace(amount, '.', '')) = 1) AS decimal,
           count(*) FILTER (WHERE regexp_matches(amount, '[eE]')) AS letter_e,
           count(*) FILTER (WHERE regexp_matches(regexp_replace(amount, '[,.]', '', 'g'), '^[0-9]+$')) AS digits_only
    FROM event_records
"""

COMPOSITE_DUPLICATES_SQL = """
    WITH g AS (
        SELECT company_name, category, effective_date, count(*) AS members, min(ord) AS first
        FROM event_records GROUP BY company_name, category, effective_date HAVING count(*) > 1
    )
    SELECT company_name, category, effective_date, members,
           md5(coalesce(company_name, 'NULL') || '|' || coalesce(category, 'NULL') || '|'
               || coalesce(effective_date, 'NULL')) AS label,
           CAST(row_number() OVER (ORDER BY members DESC, first) AS INTEGER) AS rank,
           row_number() OVER (ORDER BY members DESC, first) <= 5 AS top5
    FROM g
"""
