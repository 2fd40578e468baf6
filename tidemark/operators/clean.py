"""Cleaning of the flat event table: deduplication, standardization, repair,
imputation and a per-row quality score.

Every step maps a DataFrame to a DataFrame and takes ``by`` keys, so the same
code cleans a whole table or each source file on its own (``by=["source_file"]``)
in one job. Steps that record what they changed add ``audit_*`` columns,
which :func:`clean_events_audited` keeps for the cleaning statistics.

Deduplication keeps rows by aggregating the winning ``ord`` per key (map-side
combined, so a hot key stays cheap) and semi-joining back on ``ord``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import rules
from tidemark.functions.expressions import (
    collapse_ws,
    is_valid_uuid,
    nan_to_null,
    numeric_or_null,
    parse_event_time,
    uuid_from_text,
)
from tidemark.functions.frames import attach_scalars
from tidemark.functions.ranking import exact_quantiles
from tidemark.functions.similarity import sim_udf
from tidemark.operators.assess import as_instant
from tidemark.operators.simjoin import similar_pairs
from tidemark.session import shared_dir

TIMESTAMP_COLUMNS = ["found_at", "effective_date", "article_published_at"]


def _keep_ords(df: DataFrame, kept: DataFrame) -> DataFrame:
    return df.join(kept.select("ord"), "ord", "left_semi")


# ---------------------------------------------------------------- deduplication

def dedup_by_key(df: DataFrame, key: str = "event_id", by: Sequence[str] = ()) -> DataFrame:
    """Keep the first row (smallest ``ord``) per raw key; null keys form one group."""
    kept = df.groupBy(*by, key).agg(F.min("ord").alias("ord"))
    return _keep_ords(df, kept)


def dedup_composite(df: DataFrame, columns: Sequence[str] = ("company_name", "category", "effective_date"),
                    nulls_equal: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per raw combination of ``columns``.

    With ``nulls_equal=False`` rows with a null in any of the columns are all kept.
    """
    cols = [c for c in columns if c in df.columns]
    if len(cols) < 2:
        return df
    if nulls_equal:
        kept = df.groupBy(*by, *cols).agg(F.min("ord").alias("ord"))
        return _keep_ords(df, kept)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    kept = df.filter(complete).groupBy(*by, *cols).agg(F.min("ord").alias("ord"))
    return df.filter(~complete).unionByName(_keep_ords(df.filter(complete), kept))


def _valid_conf(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def similar_losers(df: DataFrame, threshold: float = 0.9, company: str = "company_name",
                   text: str = "summary", conf: str = "confidence", by: Sequence[str] = ()) -> DataFrame:
    """``ord`` of every row that loses a near-duplicate pair within its company.

    For rows ``e`` before ``l`` (by ``ord``) in one company with
    ``sim(e.text, l.text) >= threshold``, ``l`` loses when ``e.conf >= l.conf``,
    otherwise ``e`` loses (also when either confidence is missing).

    Rows are grouped by equal lower-cased text first. Inside one group every
    pair is similar, and all rows but one lose by group aggregates alone. That one
    is then compared with the first and last row of each confidence in the similar groups.
    """
    keys = [*by, company]
    shared_dir(df.sparkSession)
    rows = (
        df.filter(F.col(company).isNotNull() & F.col(text).isNotNull())
        .select(*keys, "ord", F.lower(F.col(text)).alias("low"), F.col(conf).cast("double").alias("c"))
        .withColumn("ok", _valid_conf(F.col("c")))
    ).checkpoint(eager=True)
    groups = rows.groupBy(*keys, "low").agg(
        F.min("ord").alias("gid"),
        F.max("ord").alias("_last"),
        F.max_by(F.col("ok"), F.col("ord")).alias("_last_ok"),
        F.max(F.when(~F.col("ok"), F.col("ord"))).alias("_last_bad"),
        F.max(F.when(F.col("ok"), F.col("c"))).alias("_m"),
    )
    first_max = (
        rows.join(groups.select(*keys, "low", "_m"), [*keys, "low"])
        .filter(F.col("ok") & (F.col("c") == F.col("_m")))
        .groupBy(*keys, "low").agg(F.min("ord").alias("_first_max"))
    )
    g = groups.join(first_max, [*keys, "low"], "left")
    # Survivor inside a group: the last row if its confidence is missing;
    # otherwise the first row holding the group maximum, if no row with a
    # missing confidence follows it.
    survivor = (
        F.when(~F.col("_last_ok"), F.col("_last"))
        .when(F.col("_last_bad").isNull() | (F.col("_first_max") > F.col("_last_bad")), F.col("_first_max"))
    )
    marked = rows.join(g.select(*keys, "low", "gid", survivor.alias("_surv")), [*keys, "low"])
    survives = F.coalesce(F.col("ord") == F.col("_surv"), F.lit(False))
    self_losers = marked.filter(~survives).select("ord")

    items = groups.select(*keys, F.col("gid").alias("id"), F.col("gid").alias("ord"), F.col("low").alias("value"))
    pairs = similar_pairs(items, threshold, block=keys, both_directions=True)
    edges = pairs.select("id_a", "id_b", F.col("similarity").alias("s_ab"), F.col("similarity_ba").alias("s_ba")) \
        .checkpoint(eager=True)
    # Every row but the survivor has lost already, so only survivors are compared with the groups next to theirs.
    # ``mine_first`` and ``other_first`` tell whether the pair is similar with the survivor's text first, or last.
    ahead = edges.select(F.col("id_a").alias("gid"), F.col("id_b").alias("other"), (F.col("s_ab") >= threshold).alias("mine_first"),
                         (F.col("s_ba") >= threshold).alias("other_first"))
    behind = edges.select(F.col("id_b").alias("gid"), F.col("id_a").alias("other"), (F.col("s_ba") >= threshold).alias("mine_first"),
                          (F.col("s_ab") >= threshold).alias("other_first"))
    survivors = marked.filter(survives).select("gid", "ord", "c", "ok")
    # Of the rows of a group with one confidence, only the first and the last can decide.
    rivals = marked.groupBy(F.col("gid").alias("other"), F.when(F.col("ok"), F.col("c")).alias("rival_c")).agg(
        F.min("ord").alias("first"), F.max("ord").alias("last"))
    met = survivors.join(ahead.unionByName(behind), "gid").join(rivals, "other")
    as_later = F.col("other_first") & F.col("ok") & (F.col("first") < F.col("ord")) & (F.col("rival_c") >= F.col("c"))
    as_earlier = F.col("mine_first") & (F.col("last") > F.col("ord")) & (
        ~F.col("ok") | F.col("rival_c").isNull() | (F.col("rival_c") > F.col("c")))
    cross_losers = met.filter(F.coalesce(as_later, F.lit(False)) | F.coalesce(as_earlier, F.lit(False))).select("ord")
    # Later steps read the table several times; the pairs and the losers are found once.
    return self_losers.unionByName(cross_losers).distinct().checkpoint(eager=True)


def dedup_similar(df: DataFrame, threshold: float = 0.9, by: Sequence[str] = ()) -> DataFrame:
    """Drop every row that loses a near-duplicate summary pair within its company."""
    losers = similar_losers(df, threshold, by=by)
    return df.join(losers, "ord", "left_anti")


# ---------------------------------------------------------------- standardization

def _token_pattern(alias: str) -> str:
    """Whole-token pattern; letters, digits, dots and apostrophes belong to tokens.
    Short bare codes (two letters or fewer, no dot) match in upper case only."""
    letters = sum(ch.isalpha() for ch in alias)
    flags = "(?U)" if (letters <= 2 and "." not in alias) else "(?iU)"
    return flags + r"(?<![\p{L}\p{N}.'])" + re.escape(alias) + r"(?![\p{L}\p{N}.'])"


def location_rewrites() -> list[tuple[str, str]]:
    """The default rewrite list: prefixes, countries, states, cities; longest alias
    first within each group, and both dotted and bare prefixes."""
    prefixes = [(a + ".", b) for a, b in rules.LOCATION_PREFIXES] + list(rules.LOCATION_PREFIXES)
    out: list[tuple[str, str]] = []
    for group in (prefixes, rules.LOCATION_COUNTRIES, rules.LOCATION_STATES, rules.LOCATION_CITIES):
        out.extend(sorted(group, key=lambda p: -len(p[0])))
    return out


def title_words(c: Column) -> Column:
    """Capitalise each word: a word is a run of letters and apostrophes."""
    runs = F.regexp_extract_all(c, F.lit(r"([\p{L}']+|[^\p{L}']+)"), 1)
    return F.when(c.isNotNull(), F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))), ""))


def standardize_location_expr(c: Column, rewrites: Sequence[tuple[str, str]] | None = None) -> Column:
    """Trim, rewrite abbreviations as whole tokens, collapse white space, title-case."""
    s = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    for alias, full in rewrites or location_rewrites():
        s = F.regexp_replace(s, _token_pattern(alias), full.replace("$", r"\$"))
    return title_words(collapse_ws(s))


def standardize_locations(df: DataFrame, column: str = "location",
                          rewrites: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rewrite ``column`` in place, keeping the input in ``<column>_raw``."""
    raw = f"{column}_raw"
    if raw not in df.columns:
        df = df.withColumn(raw, F.col(column))
    return df.withColumn(column, standardize_location_expr(F.col(column), rewrites))


def location_clusters(df: DataFrame, column: str = "location", threshold: float = 0.85,
                      by: Sequence[str] = ()) -> DataFrame:
    """Greedy clustering of distinct values in order of first appearance.

    A value is a leader when no earlier leader ``v`` has ``sim(v, value) >=
    threshold``; every other value joins the earliest such leader. Leaders are
    found in rounds (the lexicographically first maximal independent set of
    the similarity graph): an undecided value with no undecided or leading
    earlier neighbour becomes a leader, and values next to a leader become
    members. Each round is checkpointed. The canonical value of a cluster is
    its most frequent member, the earliest on ties.
    """
    by = list(by)
    shared_dir(df.sparkSession)
    values = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("freq"), F.min("ord").alias("first"))
    ).checkpoint(eager=True)
    items = values.select(*by, F.col("first").alias("id"), F.col("first").alias("ord"), "value")
    edges = similar_pairs(items, threshold, block=by).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")) \
        .checkpoint(eager=True)
    status = values.select(F.col("first").alias("id"), F.lit(0).alias("st"))  # 0 undecided, 1 leader, 2 member
    status = status.checkpoint(eager=True)
    while not status.filter(F.col("st") == 0).isEmpty():  # every round settles the earliest undecided value
        src = status.select(F.col("id").alias("src"), F.col("st").alias("sst"))
        inbound = edges.join(src, "src").groupBy("dst").agg(
            F.max(F.when(F.col("sst") == 1, 1).otherwise(0)).alias("has_leader"),
            F.max(F.when(F.col("sst") == 0, 1).otherwise(0)).alias("has_open"),
        )
        step = status.join(inbound, status["id"] == inbound["dst"], "left").select(
            "id",
            F.when(F.col("st") != 0, F.col("st"))
            .when(F.coalesce("has_leader", F.lit(0)) == 1, F.lit(2))
            .when(F.coalesce("has_open", F.lit(0)) == 0, F.lit(1))
            .otherwise(F.lit(0)).alias("st"),
        )
        status = step.checkpoint(eager=True)
    leaders = status.filter(F.col("st") == 1).select(F.col("id").alias("src"))
    membership = (
        edges.join(leaders, "src").groupBy("dst").agg(F.min("src").alias("leader"))
        .select(F.col("dst").alias("id"), "leader")
    )
    assigned = (
        values.select(*by, F.col("first").alias("id"), "value", "freq")
        .join(membership, "id", "left")
        .withColumn("leader", F.coalesce("leader", "id"))
    )
    canon = assigned.groupBy("leader").agg(
        F.max_by(F.col("value"), F.struct(F.col("freq"), -F.col("id"))).alias("canonical"))
    return assigned.join(canon, "leader").select(*by, F.col("value").alias(column), "canonical")


def cluster_locations(df: DataFrame, column: str = "location", threshold: float = 0.85,
                      by: Sequence[str] = ()) -> DataFrame:
    """Rewrite each location to its cluster's canonical value (``<column>_raw`` keeps the input)."""
    raw = f"{column}_raw"
    if raw not in df.columns:
        df = df.withColumn(raw, F.col(column))
    mapping = location_clusters(df, column, threshold, by)
    return _apply_mapping(df, mapping, column, by)


def _apply_mapping(df: DataFrame, mapping: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    m = mapping.select(*by, F.col(column).alias("_key"), F.col("canonical").alias("_canon"))
    joined = df.withColumn("_key", F.col(column)).join(m, [*by, "_key"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_canon"), F.col(column))).drop("_key", "_canon")


def category_mapping(df: DataFrame, column: str = "category", threshold: float = 0.8,
                     standard: Sequence[str] = rules.STANDARD_CATEGORIES,
                     synonyms: dict[str, list[str]] = rules.CATEGORY_SYNONYMS) -> DataFrame:
    """Per distinct non-null raw category: its normalized value.

    The key is the lower-cased, trimmed value. A standard name or synonym maps
    directly; otherwise the first standard name with ``sim(key, name) >=
    threshold`` is taken; otherwise the raw value is kept.
    """
    spark = df.sparkSession
    direct = [(s, s) for s in standard] + [(syn, s) for s, syns in synonyms.items() for syn in syns]
    direct_df = spark.createDataFrame(direct, "key string, mapped string")
    raw = (
        df.filter(F.col(column).isNotNull()).select(F.col(column).alias("category")).distinct()
        .withColumn("key", F.regexp_replace(F.lower("category"), r"(?U)^\s+|\s+$", ""))
    )
    # The direct map and the standard names are fixed, small lists.
    with_direct = raw.join(F.broadcast(direct_df), "key", "left")
    misses = with_direct.filter(F.col("mapped").isNull()).select("category", "key")
    # Each unmatched value is compared with the few standard names by
    # expanding a literal array, so no join is needed.
    names = F.array(*[F.lit(n) for n in standard])
    scored = misses.select("category", "key", F.posexplode(names).alias("rank", "name")) \
        .withColumn("s", sim_udf(F.col("key"), F.col("name")))
    fuzzy = scored.filter(F.col("s") >= threshold).groupBy("category").agg(F.min_by("name", "rank").alias("fuzzy"))
    return with_direct.join(fuzzy, "category", "left").select(
        "category", F.coalesce("mapped", "fuzzy", "category").alias("normalized"))


def normalize_categories(df: DataFrame, column: str = "category", threshold: float = 0.8) -> DataFrame:
    mapping = category_mapping(df, column, threshold).select(F.col("category").alias("_key"),
                                                             F.col("normalized").alias("_norm"))
    joined = df.withColumn("_key", F.col(column)).join(mapping, "_key", "left")
    return joined.withColumn(column, F.coalesce("_norm", column)).drop("_key", "_norm")


def company_suffix_expr(c: Column, suffixes: Sequence[str] = rules.COMPANY_SUFFIXES) -> Column:
    """Replace the first listed legal suffix found in the name by its standard
    spelling at the end. A suffix matches as a whole word, also at the very end."""
    out = None
    for s in suffixes:
        pat = r"(?iU)(?<![\p{L}\p{N}])" + re.escape(s) + r"(?![\p{L}\p{N}])"
        repl = F.concat(collapse_ws(F.regexp_replace(c, pat, "")), F.lit(" " + s))
        out = F.when(c.rlike(pat), repl) if out is None else out.when(c.rlike(pat), repl)
    return out.otherwise(collapse_ws(c))


def standardize_companies(df: DataFrame, column: str = "company_name") -> DataFrame:
    """Distinct company names with their standardized spelling."""
    names = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("company_name")).distinct()
    return names.select("company_name", company_suffix_expr(F.col("company_name")).alias("standardized"))


# ---------------------------------------------------------------- repair

def _as_double(df: DataFrame, column: str) -> Column:
    dt = df.schema[column].dataType
    if isinstance(dt, T.StringType):
        return numeric_or_null(F.col(column))
    return nan_to_null(F.col(column).cast("double"))


def repair_confidence(df: DataFrame, column: str = "confidence") -> DataFrame:
    """Coerce to a number and clamp to [0, 1]; null and NaN stay null."""
    v = _as_double(df, column)
    fixed = F.when(v < 0, F.lit(0.0)).when(v > 1, F.lit(1.0)).otherwise(v)
    # Null and NaN inputs both come out null, which is not counted as a change.
    changed = ~fixed.eqNullSafe(v)
    return df.withColumn("audit_confidence_changed", F.coalesce(changed, F.lit(False))).withColumn(column, fixed)


def repair_ids(df: DataFrame, column: str = "event_id") -> DataFrame:
    """Replace invalid (including empty) ids by a UUID derived from the old id."""
    c = F.col(column)
    bad = c.isNotNull() & ~F.coalesce(is_valid_uuid(c), F.lit(False))
    return df.withColumn("audit_id_replaced", bad).withColumn(column, F.when(bad, uuid_from_text(c)).otherwise(c))


def repair_timestamps(df: DataFrame, columns: Sequence[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Parse time text with the fixed format list; failures become null."""
    nulled = F.lit(0)
    for c in columns:
        if c not in df.columns or not isinstance(df.schema[c].dataType, T.StringType):
            continue
        parsed = parse_event_time(F.col(c))
        nulled = nulled + F.when(F.col(c).isNotNull() & parsed.isNull(), 1).otherwise(0)
        df = df.withColumn(f"_p_{c}", parsed)
    df = df.withColumn("audit_dates_nulled", nulled.cast("int"))
    for c in columns:
        if f"_p_{c}" in df.columns:
            df = df.withColumn(c, F.col(f"_p_{c}")).drop(f"_p_{c}")
    return df


def repair_amounts(df: DataFrame) -> DataFrame:
    """Null out non-numeric and negative amounts; ``amount_raw`` keeps the text.

    The audit count is computed from the input values before either column
    is replaced."""
    nulled = F.lit(0)
    fixes: dict[str, Column] = {}
    if "amount" in df.columns:
        raw = F.col("amount").cast("string")
        num = numeric_or_null(raw)
        fixes["amount"] = F.when(num >= 0, num)
        nulled = nulled + F.when(raw.isNotNull() & fixes["amount"].isNull(), 1).otherwise(0)
        df = df.withColumn("amount_raw", raw)
    if "amount_normalized" in df.columns:
        v = _as_double(df, "amount_normalized")
        fixes["amount_normalized"] = F.when(v >= 0, v)
        # NaN counts as missing already, so only real values that are dropped count.
        nulled = nulled + F.when(v.isNotNull() & fixes["amount_normalized"].isNull(), 1).otherwise(0)
    df = df.withColumn("audit_amounts_nulled", nulled.cast("int"))
    for c, e in fixes.items():
        df = df.withColumn(c, e)
    return df


def infer_category_expr(summary: Column, keywords: dict[str, list[str]] = rules.CATEGORY_KEYWORDS) -> Column:
    """Category whose keywords occur most often (each once) as substrings of the
    lower-cased summary; the first listed wins ties; null without a hit."""
    low = F.lower(summary)
    scores = []
    for i, (cat, words) in enumerate(keywords.items()):
        hits = sum((F.when(low.contains(w), 1).otherwise(0) for w in words), F.lit(0))
        scores.append(F.struct(hits.alias("hits"), F.lit(-i).alias("neg"), F.lit(cat).alias("cat")))
    best = F.array_max(F.array(*scores))
    return F.when(summary.isNotNull() & (best["hits"] > 0), best["cat"])


def infer_categories(df: DataFrame, column: str = "category", summary: str = "summary") -> DataFrame:
    inferred = infer_category_expr(F.col(summary))
    fill = F.col(column).isNull() & inferred.isNotNull()
    return df.withColumn("audit_category_inferred", fill).withColumn(
        column, F.when(F.col(column).isNull(), inferred).otherwise(F.col(column)))


def impute_median(df: DataFrame, column: str = "confidence", by: Sequence[str] = ()) -> DataFrame:
    """Fill a null ``column`` with the exact median of its non-null values (per ``by``)."""
    med = exact_quantiles(df, column, {"_median": 0.5}, by=by)
    if by:
        j = df.join(med, list(by), "left")
    else:
        # One row even when there is no value to take a median of.
        j = attach_scalars(df, med.agg(F.max("_median").alias("_median")))
    fill = F.col(column).isNull() & F.col("_median").isNotNull()
    return j.withColumn("audit_confidence_imputed", fill).withColumn(
        column, F.coalesce(F.col(column), F.col("_median"))).drop("_median")


def impute_from_column(df: DataFrame, column: str = "effective_date", source: str = "found_at") -> DataFrame:
    fill = F.col(column).isNull() & F.col(source).isNotNull()
    return df.withColumn("audit_effective_filled", fill).withColumn(column, F.coalesce(column, source))


def drop_unusable(df: DataFrame) -> DataFrame:
    """Drop rows whose event id and summary are both null; empty strings count as present."""
    return df.filter(F.col("event_id").isNotNull() | F.col("summary").isNotNull())


def row_quality_score(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """100, less 10 per missing optional field (location, amount, effective date,
    contact), less 15 for confidence below 0.7; at least 0."""
    def missing(c: str) -> Column:
        if c not in df.columns:
            return F.lit(1)
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            return F.when(col.isNull() | F.isnan(col), 1).otherwise(0)
        return F.when(col.isNull(), 1).otherwise(0)

    conf = F.col("confidence").cast("double")
    score = (F.lit(100.0) - F.lit(10.0) * (missing("location") + missing("amount_normalized")
                                          + missing("effective_date") + missing("contact"))
             - F.when(_valid_conf(conf) & (conf < 0.7), 15.0).otherwise(0.0))
    return (df.withColumn("data_quality_score", F.greatest(F.lit(0.0), score))
            .withColumn("was_cleaned", F.lit(True))
            .withColumn("cleaning_timestamp", as_instant(as_of)))


# ---------------------------------------------------------------- full cleaning

AUDIT_COLUMNS = [
    "audit_confidence_changed", "audit_id_replaced", "audit_dates_nulled", "audit_amounts_nulled",
    "audit_category_inferred", "audit_confidence_imputed", "audit_effective_filled",
]


def clean_events_audited(df: DataFrame, as_of: datetime | None = None, by: Sequence[str] = ()) -> DataFrame:
    """All cleaning steps in order, keeping the per-row ``audit_*`` columns.

    Deduplication sees raw values. The deduplicated rows are checkpointed to
    the shared folder, cutting the lineage before the standardization steps.
    """
    by = list(by)
    shared_dir(df.sparkSession)
    out = dedup_by_key(df, by=by)
    out = dedup_similar(out, by=by)
    out = dedup_composite(out, by=by)
    out = out.checkpoint(eager=True)
    out = standardize_locations(out)
    out = cluster_locations(out, by=by)
    out = normalize_categories(out)
    out = repair_confidence(out)
    out = repair_ids(out)
    out = repair_timestamps(out)
    out = repair_amounts(out)
    out = infer_categories(out)
    out = impute_median(out, by=by)
    out = impute_from_column(out)
    out = drop_unusable(out)
    return row_quality_score(out, as_of)


def clean_events(df: DataFrame, as_of: datetime | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The cleaned flat event table: every input column plus ``location_raw``,
    ``amount_raw``, ``data_quality_score``, ``was_cleaned`` and ``cleaning_timestamp``."""
    return clean_events_audited(df, as_of, by).drop(*AUDIT_COLUMNS)


def clean_by_file(df: DataFrame, as_of: datetime | None = None, file_column: str = "source_file") -> DataFrame:
    """Clean every source file on its own (own duplicate groups, clusters and
    medians), then keep the first row per event id across files."""
    per_file = clean_events(df, as_of, by=[file_column])
    return dedup_by_key(per_file)


def cleaning_stats(raw: DataFrame, audited: DataFrame) -> DataFrame:
    """Counts of one cleaning run from the input and the audited output."""
    before = raw.agg(F.count(F.lit(1)).alias("rows_in"), F.count_distinct("location").alias("_lb"),
                     F.count_distinct("category").alias("_cb"))
    after = audited.agg(
        F.count(F.lit(1)).alias("rows_out"), F.count_distinct("location").alias("_la"),
        F.count_distinct("category").alias("_ca"),
        (F.count_if("audit_confidence_changed") + F.count_if("audit_id_replaced")
         + F.coalesce(F.sum("audit_dates_nulled"), F.lit(0)) + F.coalesce(F.sum("audit_amounts_nulled"), F.lit(0))
         ).cast("long").alias("fixes"),
        (F.count_if("audit_category_inferred") + F.count_if("audit_confidence_imputed")
         + F.count_if("audit_effective_filled")).cast("long").alias("fills"),
    )
    j = attach_scalars(before, after)
    return j.select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed"),
        F.round(F.try_divide(F.col("rows_out") * F.lit(100.0), F.col("rows_in")), 2).alias("retention_pct"),
        (F.col("_lb") - F.col("_la")).alias("locations_merged"), (F.col("_cb") - F.col("_ca")).alias("categories_merged"),
        "fixes", "fills",
    )


def residual_variants(df: DataFrame, column: str = "location", threshold: float = 0.8) -> DataFrame:
    """Location pairs still similar after cleaning: earlier value first."""
    values = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value")).agg(F.min("ord").alias("ord")).withColumn("id", F.col("ord"))
    )
    pairs = similar_pairs(values, threshold, upper=1.0)
    return pairs.select("value_a", "value_b", F.round("similarity", 3).alias("similarity"))


def cleaning_effectiveness(cleaned: DataFrame, max_variants: int = 50, max_categories: int = 20) -> DataFrame:
    """Four checks on cleaned data; only the id and confidence checks are scored."""
    conf = F.col("confidence").cast("double")
    ids = cleaned.filter(F.col("event_id").isNotNull()).groupBy("event_id").count()
    dup = ids.agg(F.coalesce(F.max("count"), F.lit(0)).alias("_maxdup"))
    stats = cleaned.agg(
        F.count_distinct("category").alias("_cats"),
        F.count_if(_valid_conf(conf) & ((conf < 0) | (conf > 1))).alias("_bad"),
    )
    variants = residual_variants(cleaned).agg(F.count(F.lit(1)).alias("_pairs"))
    j = attach_scalars(attach_scalars(dup, stats), variants)
    no_dup = F.col("_maxdup") <= 1
    in_range = F.col("_bad") == 0
    score = (F.when(no_dup, 100.0).otherwise(0.0) + F.when(in_range, 100.0).otherwise(0.0)) / 2.0
    return j.select(
        no_dup.alias("no_dup_ids"), (F.col("_pairs") < max_variants).alias("few_variants"),
        (F.col("_cats") <= max_categories).alias("few_categories"), in_range.alias("conf_in_range"),
        score.alias("score"), (score >= 80).alias("success"),
    )


# ---------------------------------------------------------------- result SQL
# Plain SQL (DuckDB dialect) over the view ``event_records`` stating what some
# cleaning steps return; tests compare the DataFrame steps with them.

DEDUP_BY_KEY_SQL = """
    SELECT ord, event_id FROM event_records
    WHERE ord IN (SELECT min(ord) FROM event_records GROUP BY event_id)
"""

DROP_UNUSABLE_SQL = """
    SELECT ord, event_id, summary FROM event_records WHERE event_id IS NOT NULL OR summary IS NOT NULL
"""

REPAIR_CONFIDENCE_SQL = """
    WITH c AS (SELECT ord, CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS v, confidence AS raw
               FROM event_records)
    SELECT ord, CASE WHEN v < 0 THEN 0.0 WHEN v > 1 THEN 1.0 ELSE v END AS confidence,
           coalesce(v < 0 OR v > 1, false) AS changed
    FROM c
"""

ROW_QUALITY_SCORE_SQL = """
    SELECT ord,
           greatest(0.0, 100.0 - 10 * ((location IS NULL)::INT
                                       + (amount_normalized IS NULL OR isnan(amount_normalized))::INT
                                       + (effective_date IS NULL)::INT + (contact IS NULL)::INT)
                    - CASE WHEN confidence < 0.7 AND NOT isnan(confidence) THEN 15 ELSE 0 END) AS data_quality_score,
           true AS was_cleaned
    FROM event_records
"""
