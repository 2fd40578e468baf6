"""Document fingerprints from spot signatures.

Short common words anchor a signature: the anchor and the chain of content words
after it. Running text is full of anchors and menus, tables and boilerplate are not,
so fingerprints follow what a document says. All steps are column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import confirmed, rare_shingle_pairs
from tidemark.llm.storage import stored

#: Common words of English, French, German and Spanish that seldom carry a topic.
ANCHORS = (
    "a", "an", "and", "are", "for", "in", "is", "it", "of", "that", "the", "to", "was", "with",
    "de", "des", "du", "est", "et", "la", "le", "les", "pour", "que", "un", "une",
    "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "und", "von", "zu",
    "con", "del", "el", "en", "es", "las", "los", "para", "por", "se", "una", "y",
)
_NOT_A_WORD = "[\\x00-/:-@\\[-`{-\\x7F]+"


def with_signatures(df: DataFrame, text: str, name: str, anchors: Sequence[str] = ANCHORS, chain: int = 2) -> DataFrame:
    """``df`` with ``name``: the sorted distinct signatures of the column ``text``, as an array of int.

    A signature stands for an anchor and the ``chain`` content words that follow it,
    with any anchors between them left out. The start of a text is an anchor too. A
    text of anchors alone has one signature of all of it; one without words or null has none.
    """
    words, marked, found = (f"_{name}_{x}" for x in ("words", "marked", "found"))
    is_anchor = lambda w: w.isin(*anchors)

    def content(before: Column, word: Column) -> Column:
        """A content word, with the anchor before it if there is one; nothing for an anchor."""
        return (F.when(word.isNull() | is_anchor(word) | (word == ""), F.lit(None))
                .when((before == "") | is_anchor(before), F.concat(before, F.lit(">"), word)).otherwise(word))

    spotted = F.col(marked)
    for k in range(1, chain):
        follower = F.expr(f"slice(`{marked}`, {k + 1}, greatest(size(`{marked}`) - {k}, 0))")
        spotted = F.zip_with(spotted, follower, lambda a, b: F.when(
            F.contains(a, F.lit(">")), F.concat_ws(" ", a, F.substring_index(b, ">", -1))))
    signatures = F.array_sort(F.array_distinct(F.transform(F.filter(spotted, lambda s: F.contains(s, F.lit(">"))), lambda s: F.hash(s))))
    return (df.withColumn(words, F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_A_WORD))
            .withColumn(marked, F.array_compact(F.zip_with(F.concat(F.array(F.lit("")), words), words, content)))
            .withColumn(found, signatures)
            .withColumn(name, F.when(F.size(found) > 0, F.col(found))
                        .when(F.array_join(words, "") != "", F.array(F.hash(F.array_join(words, " "))))
                        .otherwise(F.array().cast("array<int>")))
            .drop(words, marked, found))


def as_text(signatures: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """The Jaccard similarity of two fingerprints; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    together = F.size(a) + F.size(b) - common
    return F.when(together == 0, F.lit(1.0)).otherwise(common / together)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, component_id``: documents whose fingerprints are alike, with the smallest doc_id each reaches.

    Equal fingerprints count once. Others are partitioned by length and joined on their
    rarest signatures, which loses no pair at ``percent`` of Jaccard similarity or more.
    Documents without signatures are linked with nothing. One row per row of ``docs``.
    """
    prints = with_signatures(docs.select("doc_id", "text"), "text", "shingles").select(
        "doc_id", "shingles", F.when(F.size("shingles") > 0, F.xxhash64("shingles")).alias("node"))
    prints = stored(prints)
    sets = stored(prints.where("node IS NOT NULL").select("node", "shingles").dropDuplicates(["node"]))
    pairs = rare_shingle_pairs(sets, sets.select("node", F.col("node").alias("label")), percent)
    labels = connected_components(stored(confirmed(pairs, sets, percent)))
    named = prints.join(labels, "node", "left").select("doc_id", F.coalesce("label", "node").alias("label"))
    smallest = named.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "label", "left").select("doc_id", F.coalesce("smallest", "doc_id").alias("component_id"))
