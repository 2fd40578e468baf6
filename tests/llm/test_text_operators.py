"""The text operators against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import decontaminate, language, license_scan, near_duplicates, pair_bpe, personal_data, quality, secret_scan, spot_signatures, text_arrays, token_files
from tidemark.llm.components import connected_components

SYLLABLES = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "ni", "del", "osh"]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Copies, near copies, nulls, empty, very short and very long texts, with a clashing extra column."""
    base = prose(1, 200).split()
    texts = [None, "", " \n", "Word", "two words", " ".join(base), " ".join(base), prose(2, 30_000)]
    for k in range(12):
        edited = list(base)
        for j in range(k):
            edited[15 * j + 5] = f"new{k}x{j}"
        texts.append(" ".join(edited))
    texts += ["É ẞ 中文 <|endoftext|> it's", "a  b \n c   ", "12 12 12"]
    rows = [(i, t, None if i % 3 else "x") for i, t in enumerate(texts)] + [(None, "Word", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), rows


def shingles(text):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_duplicates_equal_all_pairs(odd):
    df, rows = odd
    sets = [(i, shingles(t)) for i, t, _ in rows if i is not None]
    label = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect() if r.doc_id is not None}
    assert {i: r.component_id for i, r in got.items()} == label
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    kept = near_duplicates.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in label.items() if i == c} | {None}


def test_rarest_shingles_lose_no_pair(spark):
    r = random.Random(3)
    sets = [(k, sorted(set(range(40)) - set(r.sample(range(40), r.randint(0, 12))) | {100 + 50 * k + j for j in range(r.randint(0, 6))}))
            for k in range(30)]
    df = spark.createDataFrame(sets, "node long, shingles array<long>")
    pairs = near_duplicates.rare_shingle_pairs(df, df.select("node", F.col("node").alias("label")), 75)
    got = {tuple(sorted(p)) for p in near_duplicates.confirmed(pairs, df, 75).collect()}
    like = lambda a, b: 100 * len(set(a) & set(b)) >= 75 * len(set(a) | set(b))
    assert got == {(i, j) for i, a in sets for j, b in sets if i < j and like(a, b)}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 900L, 901L"))
    found = connected_components(links).groupBy("label").agg(F.count("*").alias("n")).collect()
    assert sorted(r.n for r in found) == [2, 301]


def test_bpe_equals_the_library(odd):
    df, rows = odd
    lib = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.VOCABULARY))
    got = sorted((r.doc_id or -1, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in pair_bpe.round_trip_digests(df).collect())
    want = []
    for i, t, _ in rows:
        ids = lib.encode(t or "", add_special_tokens=False).ids
        text = lib.decode(ids, skip_special_tokens=False)
        want.append((i or -1, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want)
    texts = {r.doc_id: r.text for r in pair_bpe.decode_documents(pair_bpe.encode_documents(df)).collect()}
    assert texts[4] == "two</w> words</w>"


def test_token_files_hold_the_ids_in_order(odd, spark, tmp_path):
    df, rows = odd
    lib = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    target = str(tmp_path / "tokens")
    token_files.write_token_files(df, target)
    got = sorted(token_files.read_token_files(spark, target).select("start", "doc_id", "ids").collect())
    start = 0
    for r, (i, t, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        assert (r.start, r.doc_id, r.ids) == (start, i, lib.encode(t or "", add_special_tokens=False).ids + [2])
        start += len(r.ids)
    assert len(got) == len(rows)


def test_contamination_equals_plain_search(odd, spark):
    df, rows = odd
    long = rows[7][1].split()
    items = [(1, " ".join(long[100:140])), (2, "two WORDS"), (10, " ".join(long[120:133])), (3, None), (None, "Word"), (4, "")]
    windows = {}
    for i, t in items:
        w = (t or "").lower().split()
        if i is not None and w:
            for k in range(max(len(w) - 13, 0) + 1):
                windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    got = {r.doc_id: r for r in decontaminate.contamination(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, t, _ in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        hit, found = set(), set()
        for k in range(len(w)):
            for n in (2, 13):
                if k + n <= len(w) and tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_personal_data_and_revealing_words(spark):
    # Made-up people and numbers.
    mail = "jo.doe@mail.example.com"
    rows = [(i, f"{prose(i, 8)} Zephyrine {mail} {prose(i + 50, 8)}") for i in range(5)]
    rows += [(i, prose(i, 40)) for i in range(10, 40)] + [(50, None), (51, "card 4111 1111 1111 1111, +1 (555) 010-9999, 10.0.0.255 and 10.0.0.256")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(df).collect()}
    text = rows[0][1]
    at, name = text.index(mail), text.index("Zephyrine")
    assert f"email:{at}:{at + len(mail)}" in got[0].spans and f"word:{name}:{name + 9}" in got[0].spans
    assert got[0].base_sha256 == hashlib.sha256(f"email:{at}:{at + len(mail)}".encode()).hexdigest()
    assert [got[51][f"n_{k}"] for k in personal_data.KINDS] == [0, 1, 1, 1] and got[10].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.sanitise(df).collect()}
    assert "Zephyrine" not in masked[0] and "[EMAIL]" in masked[0] and masked[10] == rows[5][1] and masked[50] is None


def test_revealing_words_are_masked_away_from_their_entity(spark):
    # Made-up people and addresses.
    mail = "jo.doe@mail.example.com"
    rows = [(i, f"{prose(i, 8)} Zephyrine {mail} {prose(i + 50, 8)}") for i in range(6)]
    rows += [(6, f"{mail} {prose(6, 20)} zephyrine, Zephyrine"), (7, f"{prose(7, 20)} ZEPHYRINE")] + [(i, prose(i, 40)) for i in range(10, 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(df).where("doc_id < 8").collect()}
    assert [got[i].n_word for i in (0, 6, 7)] == [1, 2, 1]
    assert got[7].spans == f"word:{len(rows[7][1]) - 9}:{len(rows[7][1])}"
    assert not any("zephyrine" in r.text.lower() for r in personal_data.sanitise(df).collect())


def test_copies_neither_prove_nor_hide_revealing_words(spark):
    # Made-up people and addresses.
    copied = [f"{prose(i, 8)} Zephyrine jo.doe@mail.example.com {prose(i + 50, 8)}" for i in range(3)]
    line = "Quillon al.roe@mail.example.com"
    texts = copied * 40 + [f"{prose(i, 12)} write to our dear friend {line} or to any other person {prose(i + 50, 12)}" for i in range(60, 65)]
    texts += [f"{prose(9, 8)} Marwenna cy.poe@mail.example.com {prose(59, 8)}"] * 40 + [prose(i, 40) for i in range(100, 300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_entities(df)
    words = {r.word for r in personal_data.revealing_words(df, found).collect()}
    assert {"zephyrine", "quillon"} <= words and "marwenna" not in words


def test_short_names_are_masked_and_common_short_words_stay(spark):
    # Made-up people and addresses.
    rows = [(i, f"{prose(i, 8)} of 李明 Kim 12B jo.doe@mail.example.com {prose(i + 50, 8)}") for i in range(5)]
    rows += [(i, f"{prose(i, 20)} of {prose(i + 500, 20)}") for i in range(10, 200)]
    masked = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all(" of [WORD] [WORD] [WORD] [EMAIL] " in r.text for r in masked)


def test_secrets_are_confirmed_by_structure():
    # Made-up tokens: a signed-token header, and a small key of the right nesting.
    import base64
    head = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').decode().rstrip("=")
    point = bytes([0x30, 0x13, 0x06, 7, *range(7), 0x06, 8, *range(8)])
    inner = point + bytes([0x03, 66]) + bytes(66)
    key = base64.b64encode(bytes([0x30, len(inner)]) + inner).decode()
    text = f"x {head}.e30.abc and {key} and {'Q' * 60} token = 'abcdef1'"
    kinds = [k for k, _, _ in secret_scan.confirmed_spans(text, [])]
    assert kinds == ["signed_token", "public_key"]
    assert [k for k, _, _ in secret_scan.form_spans(text)] == ["assign"]
    armoured = f"-----BEGIN PUBLIC KEY-----\n{key[:64]}\n{key[64:]}\n-----END PUBLIC KEY-----"
    assert secret_scan.confirmed_spans(armoured, []) == [("public_key", 0, len(armoured))]


def test_keys_are_confirmed_in_every_common_wrapping():
    # Made-up keys: the right nesting around bytes that mean nothing.
    import base64
    der = lambda tag, *parts: bytes([tag, 0x82]) + len(b"".join(parts)).to_bytes(2, "big") + b"".join(parts)
    number = der(2, bytes(range(1, 129)))
    b64 = lambda data: base64.b64encode(data).decode()
    wrap = lambda text, by="\n": by.join(text[k:k + 64] for k in range(0, len(text), 64))
    pem = lambda body, by="\n", label="PRIVATE KEY": f"-----BEGIN {label}-----{by}{body}{by}-----END {label}-----"
    rsa = der(0x30, b"\x02\x01\0", *[number] * 8)
    dsa = der(0x30, b"\x02\x01\0", *[number] * 5)
    locked = der(0x30, der(0x30, bytes.fromhex("06092a864886f70d01050d"), der(0x30)), der(4, bytes(256)))
    digest = der(0x30, der(0x30, bytes.fromhex("0609608648016503040201"), b"\x05\0"), der(4, bytes(256)))
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    keys = [pem(wrap(b64(rsa), "\\n"), "\\n"), pem(headers + wrap(b64(bytes(range(160)))), label="RSA PRIVATE KEY"), pem("Comment: mine\n\n" + wrap(b64(rsa))),
            wrap(b64(rsa)), wrap(b64(rsa), "\\n"), b64(pem(wrap(b64(rsa))).encode()), wrap(b64(pem(wrap(b64(rsa))).encode())),
            b64(dsa), b64(locked), rsa.hex().upper()]
    for key in keys:
        assert secret_scan.confirmed_spans(f"made up:\n{key}\nand so on", []) == [("private_key", 9, 9 + len(key))], key[:80]
    assert secret_scan.confirmed_spans(b64(digest), []) == []
    listed = [b64(bytes(len(dsa))), b64(dsa), b64(dsa)]
    assert len(secret_scan.confirmed_spans("\n".join(listed), [])) == 2
    header = base64.urlsafe_b64encode(b'{\n  "alg": "HS256"\n}').decode().rstrip("=")
    assert header.startswith("ewog") and secret_scan.confirmed_spans(f"{header}.e30.abc", []) == [("signed_token", 0, len(header) + 8)]


def test_spans_equal_the_plain_patterns():
    parts = ["@", "a", "b.c", "-", "1", "4111 1111 1111 1111", "255", ".", "+1", " ", "(", "é", "token=", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "deadbeef", "\n", "5500-0000-0000-0004", "1.2.3.4"]
    r = random.Random(1)
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(1, 14)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        found = personal_data.entity_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == mails and [s[1:] for s in found if s[0] == "ip"] == ips
        runs = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s[1:] for s in secret_scan.form_spans(text) if s[0] == "hex"] == runs


def test_licenses_are_found_where_they_stand(odd, spark):
    notice = "Licensed under CC BY-NC 4.0."
    rows = [(1, f"{prose(5, 100)}\n{notice}\n{prose(6, 57)}"), (2, notice), (3, prose(7, 300)), (4, None), (5, "Released under the"), (6, "MIT License")]
    got = {r.doc_id: r for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got[1].spans == "CC-BY-NC-4.0:100:107" and got[2].licenses == "CC-BY-NC-4.0"
    assert [got[i].n_notices for i in (3, 4, 5, 6)] == [0, 0, 0, 0]
    assert license_scan.find_licenses(odd[0]).count() == len(odd[1])


def test_each_license_is_told_from_its_likes(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
           "Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    texts = [("GPL-2.0", gnu.format("program", "General Public License", "2")), ("GPL-3.0", gnu.format("program", "General Public License", "3")),
             ("LGPL-2.1", gnu.format("library", "Lesser General Public License", "2.1")),
             ("AGPL-3.0", gnu.format("program", "Affero General Public License", "3")), ("MIT", "Licensed under the MIT License")]
    bsd, isc = license_scan.NOTICES["BSD-2-Clause"][0], license_scan.NOTICES["ISC"][0]
    texts += [("BSD-2-Clause", bsd.replace("1.", "*").replace("2.", "*")),
              ("ISC", f'{isc} THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES')]
    texts += [(name, notice) for name, notices in license_scan.NOTICES.items() for notice in notices]
    rows = [(i, f"{prose(i, 30)}\n{t}\n{prose(i + 900, 30)}") for i, (_, t) in enumerate(texts)]
    got = {r.doc_id: r.licenses for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert [(texts[i], got[i]) for i in got if got[i] != texts[i][0]] == []


def test_fingerprints_follow_the_text(odd):
    df, rows = odd
    prints = {r.doc_id: r.f for r in spot_signatures.with_signatures(df, "text", "f").collect()}
    assert prints[5] == prints[6] and prints[0] == prints[1] == [] and prints[7] and prints[3]
    text = "the red house of a tall man"
    one = df.sparkSession.createDataFrame([(text,), ("The  red HOUSE, of a tall man!",)], "text string")
    a, b = spot_signatures.with_signatures(one, "text", "f").collect()
    assert a.f == b.f and len(a.f) == 2
    found = {r.doc_id: r.component_id for r in spot_signatures.near_duplicates(df).collect()}
    assert found[6] == 5 and found[7] == 7 and found[0] == 0


def test_quality_is_learned_for_held_out_documents(data_dir, spark):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.document_quality(spark, folder)
    judged = found.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.93
    assert found.count() == docs.count()


def test_quality_of_odd_rows(odd, spark):
    df, rows = odd
    none = quality.train(df, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_documents(df, none, columns=["doc_id"]).collect()} == {0.5}
    assert quality.good_documents(df, none).count() == len(rows)


def test_language_of_held_out_documents(data_dir, spark, odd):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    plain = language.identify(odd[0], {"en": b"the words and the word", "fr": b"les mots et le mot"}).collect()
    assert {r.lang_pred for r in plain if r.doc_id in (0, 1, 2)} == {"und"}
    assert {r.lang_pred for r in language.identify(odd[0], {}).collect()} == {"und"}


def test_empty_tables(odd, spark):
    none = odd[0].where("false")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    results = [near_duplicates.near_duplicates(none), near_duplicates.without_near_duplicates(none), decontaminate.contamination(none, items),
               decontaminate.contamination(none, items.where("false")), personal_data.personal_data(none), personal_data.sanitise(none),
               pair_bpe.encode_documents(none), secret_scan.find_secrets(none), license_scan.find_licenses(none), language.identify(none, {}),
               spot_signatures.near_duplicates(none)]
    assert [r.count() for r in results] == [0] * len(results)


def test_texts_full_of_addresses_or_key_lines_take_seconds():
    # Made-up addresses and key lines.
    started = time.monotonic()
    text = " and ".join(f"jo{i}.doe@mail.example.com" for i in range(50_000))
    found = personal_data.entity_spans(text)
    covered = personal_data.Covered(found)
    assert len(found) == 50_000 and all(personal_data.nearby_words(text, s, 5, covered) for s in found)
    assert secret_scan.confirmed_spans("-----BEGIN PRIVATE KEY-----\nabc\n" * 50_000, []) == []
    assert time.monotonic() - started < 30


def test_masking_keeps_columns_of_any_name(spark):
    rows = [(1, "to jo.doe@mail.example.com", "a", 7, None), (2, None, "b", None, [1])]
    df = spark.createDataFrame(rows, "doc_id long, text string, words string, text_hash int, row array<int>")
    got = personal_data.sanitise(df)
    assert got.schema == df.schema and {tuple(r) for r in got.drop("row").collect()} == {(1, "to [EMAIL]", "a", 7), (2, None, "b", None)}


def test_signatures_of_two_numbers_are_no_keys():
    import base64
    number = lambda n: bytes([2, n]) + bytes(range(1, n + 1))
    pair = lambda a, b: base64.b64encode(bytes([0x30, len(a + b)]) + a + b).decode()
    assert secret_scan.confirmed_spans(pair(number(60), number(60)), []) == []
    big = bytes([0x30, 0x81, 66 + 1 + 5, 2, 0x81, 64]) + bytes(range(1, 65)) + bytes([2, 3, 1, 0, 1])
    assert [k for k, _, _ in secret_scan.confirmed_spans(base64.b64encode(big).decode(), [])] == ["public_key"]


def test_hashes_do_not_depend_on_the_place():
    """Words hash alike in every block of a long text, also across the end of one."""
    import pyarrow as pa
    word = "palimpsest" * 30_000
    hashes = [next(text_arrays.words(pa.array([f"{'x' * k} alpha {word} {'y' * k} alpha {word}"]), text_arrays.NOT_SPACE)).hashes for k in (1, 131_060, 300_000)]
    assert len({h[1] for h in hashes} | {h[4] for h in hashes}) == 1 and len({h[2] for h in hashes} | {h[5] for h in hashes}) == 1
    assert len({h[0] for h in hashes}) == 3


def test_byte_encoding_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    ours, lib, r = token_files.ByteEncoder(path), Tokenizer.from_file(path), random.Random(9)
    texts = ["".join(chr(r.choice([r.randrange(0x370), r.randrange(0xD800), r.randrange(0xE000, 0x110000)])) if r.random() < 0.4 else r.choice(" \n\tabc'st1.")
                     for _ in range(r.randrange(40))) for _ in range(20_000)] + ["a <|endoftext|> b", "z" * 100_000, " " * 1000]
    assert [ours.encode(t) for t in texts] == [e.ids for e in lib.encode_batch(texts, add_special_tokens=False)]
