"""Event categories learned from the words of the summaries that have one.

A naive Bayes classifier on words and word pairs: training counts, for every term, the
summaries of each category that hold it. That is one aggregate, whose result is a
table with one row for each term, and a summary is scored by joining its terms with
that table. Weights are whole numbers, so a score does not depend on the order in
which they are added, and equal summaries always get the same category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import rules
from tidemark.session import shared_dir

#: Weights are logarithms in millionths.
_UNIT = 1_000_000


@dataclass
class CategoryModel:
    """``terms(term, weights)`` with a weight for each of ``categories``, and the weights that every summary starts with."""

    categories: list[str]
    terms: DataFrame
    start: list[int]


def summary_terms(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a text, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_compact(F.array_distinct(F.concat(words, pairs)))  # the last word begins no pair


def learn_categories(events: DataFrame, categories: Sequence[str] = rules.STANDARD_CATEGORIES, smoothing: float = 0.1) -> CategoryModel:
    """A model from the rows of ``events`` that have a summary and one of ``categories``; all others are ignored.

    Without any such row, all summaries get the first category.
    """
    shared_dir(events.sparkSession)
    known = events.where(F.col("summary").isNotNull() & F.col("category").isin(*categories)).select("summary", "category")
    times = [F.count_if(F.col("category") == c).alias(f"n{i}") for i, c in enumerate(categories)]
    rows = known.agg(*times).first()
    counts = known.select("category", F.explode(summary_terms(F.col("summary"))).alias("term")).groupBy("term").agg(*times).checkpoint(eager=True)
    sums = counts.agg(F.count("*").alias("terms"), *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(categories))]).first()
    weight = lambda i: F.log((F.col(f"n{i}") + smoothing) / F.lit(float(sums[f"n{i}"] + smoothing * max(sums["terms"], 1))))
    terms = counts.select("term", F.array(*[F.round(weight(i) * _UNIT).cast("long") for i in range(len(categories))]).alias("weights"))
    start = [round(log((rows[f"n{i}"] + 1) / (sum(rows) + len(categories))) * _UNIT) for i in range(len(categories))]
    return CategoryModel(list(categories), terms, start)


def predict_categories(summaries: DataFrame, model: CategoryModel) -> DataFrame:
    """``summary, predicted`` for every distinct non-null ``summary``. In a tie the category listed first wins."""
    texts = summaries.where("summary IS NOT NULL").select("summary").distinct().select("summary", F.xxhash64("summary").alias("id"))
    found = texts.select("summary", "id", F.explode_outer(summary_terms(F.col("summary"))).alias("term")).join(model.terms, "term", "left")
    n = range(len(model.categories))
    scores = found.groupBy("id", "summary").agg(*[F.coalesce(F.sum(F.col("weights")[i]), F.lit(0)).alias(f"s{i}") for i in n])
    best = F.array_max(F.array(*[F.struct((F.col(f"s{i}") + model.start[i]).alias("score"), F.lit(-i).alias("place")) for i in n]))
    return scores.select("summary", F.element_at(F.array(*map(F.lit, model.categories)), 1 - best["place"]).alias("predicted"))


def fill_categories(events: DataFrame, model: CategoryModel) -> DataFrame:
    """``events`` with null categories filled from their summaries; rows without a summary stay as they are."""
    missing = events.where("category IS NULL")
    guesses = predict_categories(missing, model).withColumnRenamed("summary", "_summary")
    joined = events.join(guesses, F.col("category").isNull() & (F.col("summary") == F.col("_summary")), "left")
    return joined.withColumn("category", F.coalesce("category", "predicted")).select(*events.columns)


def learned_categories(events: DataFrame, categories: Sequence[str] = rules.STANDARD_CATEGORIES, every: int = 5) -> DataFrame:
    """``ord, role, category, predicted``: categories for the rows that miss one (``fill``), and a test of them.

    Of the rows with one of ``categories``, those with ``ord`` divisible by ``every``
    are kept from training and returned as ``test``, with their stored category.
    """
    labelled = F.coalesce(F.col("category").isin(*categories), F.lit(False))
    tested = labelled & (F.col("ord") % every == 0)
    model = learn_categories(events.where(labelled & ~tested), categories)
    asked = events.where(F.col("summary").isNotNull() & (tested | F.col("category").isNull())).select(
        "ord", F.when(labelled, F.lit("test")).otherwise(F.lit("fill")).alias("role"), "category", "summary")
    return asked.join(predict_categories(asked, model), "summary").select("ord", "role", "category", "predicted")
