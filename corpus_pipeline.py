"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each step takes the documents that the one before kept, as a table, and returns them
with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import without_contaminated
from tidemark.llm.near_duplicates import without_near_duplicates
from tidemark.llm.pair_bpe import encode_documents
from tidemark.llm.personal_data import sanitise
from tidemark.llm.quality import good_documents, learned_model
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return good_documents(docs, learned_model(spark, docs, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows."""
    return sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stored(step(spark, docs, sf_dir))
    return docs
