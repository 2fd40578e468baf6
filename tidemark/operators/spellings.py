"""New spellings of known names, found as they are delivered.

The store keeps every spelling of each field with its first row. A delivery brings a
few new ones, which are compared with the stored ones and with each other; events of
earlier days are not read again, and stored spellings not compared among themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import round_half, utc_date
from tidemark.operators.assess import SPELLINGS
from tidemark.operators.simjoin import similar_pairs
from tidemark.session import shared_dir
from tidemark.sources.sinks import write_run_partition
from tidemark.sources.tables import read_stored

_KNOWN = "field string, value string, at timestamp, ord long, delivered date"
_PAIRS = "field string, known string, spelling string, day date, similarity double"


def first_spellings(events: DataFrame) -> DataFrame:
    """``field, value, at, ord``: every different value of the compared fields with the arrival and place of its first row."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in SPELLINGS]))
    return events.select(values.alias("v"), "ingested_at", "ord").where("v.value IS NOT NULL").groupBy("v.field", "v.value").agg(
        F.min(F.struct(F.col("ingested_at").alias("at"), "ord")).alias("first")).select("field", "value", "first.*")


def resembling(spellings: DataFrame) -> DataFrame:
    """``field, known, spelling, day, similarity``: the later of two alike spellings, for all pairs with one where ``new``."""

    def pairs(field: str) -> DataFrame:
        least, _, text = SPELLINGS[field]
        own = spellings.where(F.col("field") == field)
        items = own.select(F.col("ord").alias("id"), F.struct(F.unix_micros("at").alias("at"), "ord").alias("ord"), text(F.col("value")).alias("value"), "new")
        side = lambda x, name, *more: own.select(F.col("ord").alias(f"id_{x}"), F.col("value").alias(name), *more)
        return (similar_pairs(items, least, upper=1.0, new="new").select("id_a", "id_b", "similarity")
                .join(side("a", "known"), "id_a").join(side("b", "spelling", utc_date("at").alias("day")), "id_b")
                .select(F.lit(field).alias("field"), "known", "spelling", "day", round_half("similarity", 3).alias("similarity")))

    return reduce(DataFrame.unionByName, map(pairs, SPELLINGS))


def add_deliveries(spark: SparkSession, events: DataFrame, store: str) -> None:
    """Compare the spellings that arrive on days after those in ``store``, and add them to it.

    Days must come in order, each complete. The spellings are written last, with the
    last day of their delivery, so a run that stops before is simply made again.
    """
    shared_dir(spark)
    known = read_stored(spark, f"{store}/known")
    day = utc_date("ingested_at")
    if known is None:
        known = spark.createDataFrame([], _KNOWN)
    else:
        events = events.where(day > F.lit(known.agg(F.max("delivered")).first()[0]))
    last = events.agg(F.max(day)).first()[0]
    if last is None:
        return
    new = first_spellings(events).join(known.select("field", "value"), ["field", "value"], "left_anti").withColumn("delivered", F.lit(last)).checkpoint(eager=True)
    found = resembling(known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True))))
    write_run_partition(found, f"{store}/pairs", last.toordinal())
    new.write.mode("append").parquet(f"{store}/known")


def new_spellings(spark: SparkSession, store: str) -> DataFrame:
    """All pairs found so far: ``field, known, spelling, day, similarity``."""
    pairs = read_stored(spark, f"{store}/pairs")
    return spark.createDataFrame([], _PAIRS) if pairs is None else pairs.drop("run_id")
