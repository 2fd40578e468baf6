"""Values read out of the event table that its columns don't hold as such: money
amounts in free text, one master row for each company, and its funding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import parse_event_time, utc_date

CURRENCIES = {
    "$": "USD", "usd": "USD", "dollars": "USD",
    "€": "EUR", "eur": "EUR", "euros": "EUR",
    "£": "GBP", "gbp": "GBP", "pounds": "GBP",
}
# Powers of ten.
SCALES = {"k": 3, "m": 6, "million": 6, "bn": 9, "billion": 9}

_SPACE = r"[\s\p{Z}\x1C-\x1F\x85]*+"
# 1: minus, 2: sign or code, 3: digits, 4: exponent, 5: scale, 6: currency word.
_AMOUNT = "(?i)^" + _SPACE + _SPACE.join([
    r"(-)?", r"(\$|€|£|usd|eur|gbp)?", r"([0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+)(?:e([+-]?[0-9]++))?+",
    r"(k|million|m|billion|bn)?", r"(dollars|euros|pounds)?"]) + _SPACE + "$"


def recover_amounts(df: DataFrame, column: str = "amount") -> DataFrame:
    """``ord, value, currency`` of every row with amount text, such as ``$2.5M`` or ``3 million euros``.

    Text that is no single amount, or one too large for a double, gives null for
    both. Amounts without a currency are taken as US dollars.
    """
    part = lambda i: F.lower(F.regexp_extract(F.col(column).cast("string"), _AMOUNT, i))
    look_up = lambda table, key: F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), key)
    exponent = F.coalesce(part(4).try_cast("double"), F.lit(0.0))
    # The scale is added to the exponent, not multiplied, so that 2.3M is exactly 2300000.
    power = F.greatest(F.least(exponent, F.lit(1e9)), F.lit(-1e9)).cast("int") + F.coalesce(look_up(SCALES, part(5)), F.lit(0))
    size = F.concat(F.replace(part(3), F.lit(","), F.lit("")), F.lit("e"), power.cast("string")).try_cast("double")
    read = df.where(F.col(column).isNotNull()).select(
        "ord", F.when(size < float("inf"), F.when(part(1) == "-", -size).otherwise(size)).alias("value"),
        F.coalesce(look_up(CURRENCIES, part(2)), look_up(CURRENCIES, part(6)), F.lit("USD")).alias("currency"))
    return read.withColumn("currency", F.when(F.col("value").isNotNull(), F.col("currency")))


def company_master(events: DataFrame, known: DataFrame) -> DataFrame:
    """One row per company id of ``events``, with its most frequent name, domain and ticker.

    Ties go to the value that comes first by ``ord``. ``in_warehouse`` tells whether
    ``known`` holds the id. Equal values are counted before anything is gathered by
    company, so a company with very many events costs no more than its spellings.
    """
    fields = {"name": "company_name", "domain": "company_domain", "ticker": "company_ticker"}
    spelled = F.explode(F.array(*[F.struct(F.lit(k).alias("field"), F.col(c).alias("value")) for k, c in fields.items()]))
    counts = (events.where("company_id IS NOT NULL").select("company_id", "ord", "ingested_at", spelled.alias("s"))
              .groupBy("company_id", "s.field", "s.value")
              .agg(F.count("*").alias("n"), F.min("ord").alias("first"),
                   F.min("ingested_at").alias("seen_from"), F.max("ingested_at").alias("seen_to")))
    best = lambda k: F.max_by("value", F.when((F.col("field") == k) & F.col("value").isNotNull(), F.struct("n", -F.col("first")))).alias(k)
    companies = counts.groupBy("company_id").agg(
        *[best(k) for k in fields], F.sum(F.when(F.col("field") == "name", F.col("n"))).alias("events"),
        F.count(F.when(F.col("field") == "name", F.col("value"))).alias("spellings"),
        F.min("seen_from").alias("first_seen"), F.max("seen_to").alias("last_seen"))
    held = known.select("company_id", F.lit(True).alias("held")).where("company_id IS NOT NULL").distinct()
    return companies.join(held, "company_id", "left").select(
        *companies.columns, F.coalesce("held", F.lit(False)).alias("in_warehouse"))


def funding_report(events: DataFrame) -> DataFrame:
    """``company_id, name, year, currency, rounds, total, largest``: the funding of each company per year and currency.

    Counts rows with a financing type and a company; of an event that was delivered
    several times only the first row by ``ord``. Amounts are read from their text;
    a missing or negative one counts as a round without a currency. The year is that of the
    effective date, or else of the found time.
    """
    funded = events.where("financing_type IS NOT NULL AND company_id IS NOT NULL")
    has_id = F.col("event_id").isNotNull() & (F.col("event_id") != "")
    once = funded.where(has_id).groupBy("event_id").agg(F.min("ord").alias("ord")).select("ord").unionByName(funded.where(~has_id).select("ord"))
    amounts = recover_amounts(funded).where("value >= 0")
    year = F.year(utc_date(F.coalesce(parse_event_time("effective_date"), parse_event_time("found_at"))))
    names = company_master(events, events.select("company_id").where("false")).select("company_id", "name")
    rounds = funded.select("ord", "company_id", year.alias("year")).join(once, "ord", "left_semi").join(amounts, "ord", "left")
    return rounds.groupBy("company_id", "year", "currency").agg(
        F.count("*").alias("rounds"), F.sum("value").alias("total"), F.max("value").alias("largest")).join(names, "company_id").select(
        "company_id", "name", "year", "currency", "rounds", "total", "largest")
