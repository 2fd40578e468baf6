"""Language identification by compression.

Each language has a raw-content zstandard dictionary cut from sample texts. A text
belongs to the language whose dictionary compresses it best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import slices, text_buffers
from tidemark.sources.tables import read_table

UNDETERMINED = "und"
_PIECE = 4096


def learn_dictionaries(docs: DataFrame, usable: Column | None = None, documents: int = 400,
                       size: int = 64 << 10) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes for each ``lang`` value of ``docs``, the most frequent first.

    Text is taken in equal parts from at most ``documents`` documents of a language,
    drawn by a hash of doc_id. Rows without a text, language or doc_id are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    if usable is not None:
        known = known.where(usable)
    samples = {}
    counts = known.groupBy("lang").count().collect()
    for lang in [r.lang for r in sorted(counts, key=lambda r: (-r["count"], r.lang))]:
        drawn = (known.where(F.col("lang") == lang).select(F.xxhash64("doc_id").alias("h"), "doc_id")
                 .orderBy("h", "doc_id").limit(documents))
        texts = known.join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id", "left_semi").where(F.col("lang") == lang)
        parts = texts.select("doc_id", F.lower(F.substring("text", 1, size)).alias("text")).orderBy("doc_id", "text").collect()
        raw = [r.text.encode("utf-8") for r in parts]
        share = size // max(len(raw), 1)
        # Short texts leave room, which the longer ones fill.
        while sum(min(len(r), share) for r in raw) < size and share < max(map(len, raw), default=0):
            share *= 2
        samples[lang] = b"\n".join(r[:share] for r in raw)[:size]
    return samples


class CompressionClassifier:
    """Chooses the dictionary with which a text takes the fewest bytes; in a tie, the one given first."""

    def __init__(self, samples: dict[str, bytes], level: int = 5):
        self.languages = list(samples)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=content, level=level, write_content_size=False, write_checksum=False, write_dict_id=False))

    def sizes(self, text: str) -> list[int]:
        """The compressed size by language. The whole text is compressed, in pieces that stay close to the dictionary."""
        raw = text.lower().encode("utf-8")
        pieces = [raw[k:k + _PIECE] for k in range(0, len(raw), _PIECE)]
        return [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]

    def predict(self, text: str | None, margin: float = 0.0) -> tuple[str, float]:
        """``(language, score)``; undetermined without a letter or if the runner-up is within ``margin``.

        The score grows from 0.5 (a tie of the two best) to 1 with the share of bytes saved against the runner-up.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        sizes = self.sizes(text)
        order = np.argsort(sizes, kind="stable")
        best, second = sizes[order[0]], sizes[order[1]] if len(order) > 1 else 2 * sizes[order[0]]
        saved = 1 - best / second
        return (self.languages[order[0]] if saved >= margin else UNDETERMINED), 1 - 0.5 * float(np.exp(-20 * saved))


def identify(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.0) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``docs``.

    A text that is null or has no letter is ``und``, with score 0, and so is one whose
    two best languages differ by less than ``margin`` of the bytes. One row per row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(samples)
        for batch in batches:
            _, offsets = text_buffers(batch.column("text"))
            for rows in slices(offsets, 1 << 22):
                part = batch.slice(rows.start, rows.stop - rows.start)
                found = [classifier.predict(t, margin) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text of ``documents``; a third of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = learn_dictionaries(docs, ~held_out)
    return identify(docs, samples).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
