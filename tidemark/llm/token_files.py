"""Token ids as Parquet files for training: written in document order, read selectively.

Each row holds one document's ids as a list column. Files carry page indexes, and
their row groups and pages are small enough that a reader fetches the ids of a few
documents, or the narrow columns of all, without reading the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tidemark.llm.pair_bpe import byte_characters, vocabulary_path
from tidemark.llm.storage import scratch_path
from tidemark.llm.text_arrays import slices, text_buffers
from tidemark.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SCHEMA = "doc_id long, file_no int, start_in_file long, n_tokens long, ids array<int>"

# How byte-level vocabularies cut text before they look for pairs to merge.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes with a byte-level vocabulary file.

    Where tokens are numbered in the order of their merges, the numbers alone say what
    to merge, and texts without added tokens take the faster of two libraries.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.added = [t["content"] for t in spec["added_tokens"]]
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        self.by_number = None
        if merged == sorted(merged):
            value = {c: b for b, c in enumerate(byte_characters())}
            ranks = {bytes(value[c] for c in t): i for t, i in vocab.items() if t not in self.added}
            self.by_number = tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        if self.by_number is None or any(t in text for t in self.added):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.by_number.encode_ordinary(text)


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def write_token_files(docs: DataFrame, target: str, path: str | None = None, end_id: int = END_ID,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text and write the ids, in ascending doc_id order, to ``target``.

    ``end_id`` follows each document; a null text has that id alone. Ids are
    dictionary-encoded where few differ, else bit-packed as differences. Rows
    without a doc_id come first.
    """
    path = vocabulary_path(path, VOCABULARY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = text_buffers(batch.column("text"))
            for rows in slices(offsets, 1 << 22):
                part = batch.slice(rows.start, rows.stop - rows.start)
                encode = _encoder(path).encode
                ids = [np.array([*encode(t), end_id], np.int32) for t in part.column("text").fill_null("").to_pylist()]
                sizes = np.array(list(map(len, ids)), np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.full(len(ids), file_no, np.int32)), pa.array(starts),
                    pa.array(sizes), _id_lists(ids)], ["doc_id", "file_no", "start_in_file", "n_tokens", "ids"])

    (docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(run, SCHEMA).write
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.dictionary.page.size", page_bytes).option("compression", "zstd").parquet(target))


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """The rows of token files, each with ``start``: the number of ids in all documents before it.

    Only the columns that are used are read, so sizes and starts come without the ids.
    """
    rows = spark.read.schema(SCHEMA).parquet(source)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = files.select("file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "file_no").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` computed from the ids themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            cuts, data = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(cuts).astype(np.int64)),
                                              pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back and return each document's place and checksum."""
    target = scratch_path(spark)
    write_token_files(read_table(spark, folder, "documents"), target)
    return token_checksums(read_token_files(spark, target))
