"""Personal data, and the words that give it away.

Addresses and numbers are found by their form. A word next to them can reveal them
too: the corpus shows how much. If a word w stands near an entity e in many texts
and seldom elsewhere, knowing w tells most of the information of e. With frequencies
in distinct texts, the share told is 1 + log P(e | w) / IC(e), where IC(e) = -log P(e).
Words above a threshold are masked along with the entity, and wherever else they
stand: away from the entity they disclose it just as well.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import small, stored
from tidemark.llm.text_arrays import returning_memory
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
BROADCAST_ROWS = 1_000_000
BATCH_WORDS = 200_000

Span = tuple[str, int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from each @ outwards so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(free, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def entity_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of every address and number, by kind and then place."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


class Covered:
    """Tells quickly whether a stretch of text meets any of many spans."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        k = bisect_right(self.ends, start)
        return k < len(self.starts) and self.starts[k] < end


def nearby_words(text: str, span: Span, reach: int, covered: Covered) -> list[str]:
    """The ``reach`` words on either side of a span, outside all covered spans."""
    begin, end = max(0, span[1] - 24 * reach), min(len(text), span[2] + 24 * reach)
    before = [m for m in _WORD.finditer(text, begin, span[1])][-reach:]
    after = [m for m in _WORD.finditer(text, span[2], end)][:reach]
    return [m[0].lower() for m in before + after if not covered.meets(*m.span())]


def placed_words(text: str) -> Iterator[tuple[str, int, int]]:
    """``(word, start, end)`` of every word outside all addresses and numbers, in lower case."""
    spans, k, covered = sorted(s[1:] for s in entity_spans(text)), 0, 0
    for m in _WORD.finditer(text):
        start, end = m.span()
        while k < len(spans) and spans[k][0] < end:
            covered = max(covered, spans[k][1])
            k += 1
        if covered <= start:
            yield m[0].lower(), start, end


def describe(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_entities(docs: DataFrame, reach: int = 5) -> DataFrame:
    """Per row: doc_id, text_hash, a count for each kind, spans as text, and the words near each entity.

    Each pair of an entity and a word stands once in ``near``; an empty word stands for the entity itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, near = {k: [] for k in KINDS}, [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = entity_spans(text)
                for k in KINDS:
                    counts[k].append(sum(s[0] == k for s in found))
                spans.append(describe(found))
                covered = Covered(found)
                pairs = {(text[span[1]:span[2]].lower(), w) for span in found for w in ("", *nearby_words(text, span, reach, covered))}
                near.append([{"entity": e, "word": w} for e, w in sorted(pairs)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(counts[k], pa.int64()) for k in KINDS),
                 pa.array(spans, pa.string()), pa.array(near, near_type)],
                ["doc_id", "text_hash", *(f"n_{k}" for k in KINDS), "spans", "near"])

    near_type = pa.list_(pa.struct([("entity", pa.string()), ("word", pa.string())]))
    schema = ("doc_id long, text_hash long, " + ", ".join(f"n_{k} long" for k in KINDS)
              + ", spans string, near array<struct<entity: string, word: string>>")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(returning_memory(run), schema)


def _in_batches(rows: Iterator[tuple], fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_WORDS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), fields.values())], list(fields))


def shared_among_copies(df: DataFrame, copies: DataFrame) -> DataFrame:
    """``df`` with ``share``, one divided by the number of copies of the row's text: sums of it count distinct texts."""
    return df.join(small(copies, BROADCAST_ROWS), "text_hash", "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1))).drop("copies")


def word_shares(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``(word, share)`` for each different word of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((word, share) for batch in batches for text, share in zip(batch.column("text"), batch.column("share").to_pylist())
                for word in {w.lower() for w in set(_WORD.findall(text.as_py() or ""))})
        yield from _in_batches(rows, {"word": pa.string(), "share": pa.float64()})

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    return shared_among_copies(texts, copies).select("text", "share").mapInArrow(returning_memory(run), "word string, share double")


def revealing_words(docs: DataFrame, found: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """The words that tell at least ``threshold`` of the information of an entity they stand near.

    A pair must stand in ``support`` distinct texts. All frequencies count distinct
    texts, so copies of one text prove nothing and hide nothing.
    """
    copies = stored(found.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1"))
    texts = F.round(F.sum("share"))
    shared = shared_among_copies(found.select("text_hash", "near"), copies)
    near = shared.select("share", F.explode("near").alias("n")).select("share", "n.entity", "n.word")
    frequent = stored(near.groupBy("entity", "word").agg(texts.alias("together")).where(F.col("together") >= support))
    pairs = frequent.where("word != ''")
    if pairs.isEmpty():
        return pairs.select("word")
    entities = frequent.where("word = ''").select("entity", F.col("together").alias("n_entity"))
    counts = word_shares(docs, copies).groupBy("word").agg(texts.alias("n_word"))
    total = shared_among_copies(found.select("text_hash"), copies).agg(texts).first()[0]
    information = F.greatest(F.log2(F.lit(total) / F.col("n_entity")), F.lit(1.0))
    told = 1 + F.log2(F.least(F.col("together") / F.col("n_word"), F.lit(1.0))) / information
    return small(pairs, BROADCAST_ROWS).join(counts, "word").join(entities, "entity").where(told >= threshold).select("word").distinct()


def words_of_texts(docs: DataFrame) -> DataFrame:
    """``(text_hash, word, start, end)`` for every word of every whole text, outside addresses and numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((text_hash, *word) for batch in batches for text_hash, text in zip(batch.column("text_hash").to_pylist(), batch.column("text"))
                for word in placed_words(text.as_py() or ""))
        yield from _in_batches(rows, {"text_hash": pa.int64(), "word": pa.string(), "start": pa.int32(), "end": pa.int32()})

    return docs.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(returning_memory(run), "text_hash long, word string, start int, end int")


def revealing_spans(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """``(text_hash, words)``: all places of revealing words, for each text that has any."""
    revealing = stored(revealing)
    if revealing.isEmpty():
        return docs.sparkSession.createDataFrame([], "text_hash long, words array<struct<start: int, end: int>>")
    places = words_of_texts(docs).join(small(revealing, BROADCAST_ROWS), "word")
    spans = places.select("text_hash", F.struct("start", "end").alias("span")).distinct()
    return spans.groupBy("text_hash").agg(F.array_sort(F.collect_list("span")).alias("words"))


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in every whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the entities as
    ``kind:start:end``, by kind and place, comma-joined), spans (the same with the
    revealing words as kind ``word`` at the end) and n_word. Places count code points.
    One row per row; a null text counts as empty.
    """
    found = stored(find_entities(docs))
    extra = stored(revealing_spans(docs, revealing_words(docs, found)))
    words = F.transform("words", lambda s: F.concat_ws(":", F.lit("word"), s["start"], s["end"]))
    return found.join(small(extra, BROADCAST_ROWS, F.size("words")), "text_hash", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.when(F.col("spans") != "", F.col("spans")), words).alias("spans"),
        F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_word"))


def _generalised(text: str, kind: str) -> str:
    return "[NUMBER]" if kind == "word" and text.isdigit() else f"[{kind.upper()}]"


def mask(text: str, words: list[dict] | None) -> str:
    """The text with every entity and revealing word replaced by its kind; overlapping spans become one."""
    spans = sorted([(s, e, k) for k, s, e in entity_spans(text)] + [(w["start"], w["end"], "word") for w in words or []])
    out, done = [], 0
    for s, e, kind in spans:
        if s >= done:
            out += [text[done:s], _generalised(text[s:e], kind)]
        done = max(done, e)
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; all other columns and rows stay. Null texts stay null."""
    found = stored(find_entities(docs))
    extra = stored(revealing_spans(docs, revealing_words(docs, found)))
    # The row travels as one column, so that its own columns can have any names.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(small(extra, BROADCAST_ROWS, F.size("words")), "text_hash", "left")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column("row").flatten()))
            texts = [t.as_py() for t in columns["text"]]
            columns["text"] = pa.array([None if t is None else mask(t, w.as_py()) for t, w in zip(texts, batch.column("words"))], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return joined.select("row", "words").mapInArrow(returning_memory(run), docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data(read_table(spark, folder, "documents"))
