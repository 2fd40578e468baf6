"""Every stage of the corpus pipeline, alone on what it gets, and all of them in a row; the texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm import pair_bpe

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SYLLABLES = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "ni", "del", "osh"]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose (0 to 79), junk (100 to 179), copies (200 to 204), benchmark passages (210), an address (220), null and empty texts."""
    place = tmp_path_factory.mktemp("corpus")
    item = prose(5000, 30)
    texts = {i: prose(i, 120) for i in range(80)} | {i: " ".join(random.Random(i).choices(["$$$", "BUY!!", ">>>", "0x0", "@@"], k=120)) for i in range(100, 180)}
    texts |= {200 + i: prose(777, 150) + " end" * i for i in range(5)} | {210: f"{prose(211, 40)} {item} {prose(212, 40)}"}
    texts |= {220: f"{prose(221, 60)} jo.doe@mail.example.com {prose(222, 60)}", 230: None, 231: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(180) if i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    return str(place), texts


def test_each_stage_does_its_part(spark, folder):
    place, texts = folder
    docs = spark.read.parquet(f"{place}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    result = {name: stage(spark, docs, place) for name, stage in stages.items()}
    assert all(df.schema == docs.schema for name, df in result.items() if name != "token ids")
    left = {name: {r.doc_id: r for r in df.collect()} for name, df in result.items()}
    gone = lambda name: texts.keys() - left[name].keys()
    assert set(range(100, 180)) <= gone("quality classifier") <= {*range(100, 180), 230, 231}
    assert gone("near duplicates") == {201, 202, 203, 204}
    assert gone("benchmark decontamination") == {210}
    masked = left["personal data"]
    assert masked.keys() == texts.keys() and masked[220].text == texts[220].replace("jo.doe@mail.example.com", "[EMAIL]")
    assert all(masked[i].text == t and masked[i].n_chars == (None if t is None else len(t)) for i, t in texts.items() if i != 220)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.VOCABULARY))
    assert {i: r.ids for i, r in left["token ids"].items()} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_all_stages_in_a_row(spark, folder):
    place, texts = folder
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, place).collect()}
    assert set(range(80)) | {200, 220} <= got.keys() <= set(range(80)) | {200, 220, 230, 231}
    empty = f"{place}/none"
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{place}/{table}.parquet").where("false").write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
