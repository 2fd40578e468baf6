"""Conversations come back from their formatted text as they were, whatever the texts hold."""

import hashlib
import random

import pytest

from tidemark.llm import chat_format

PIECES = ["<s>", "</s>", "[INST] ", " [/INST]", "[ROLE] ", " [/ROLE]", "\\", "<", "[", "/s>", "INST]", "<\\/s>", "[\\\\/INST]", "user", " ", "\n", "é", "中", "a $1", ""]


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up turns that hold the marks of the format, whole, in parts and already escaped."""
    r = random.Random(2)
    text = lambda: "".join(r.choices(PIECES, k=r.randrange(9)))
    rows = [(c, t, r.choice(["user", "assistant", "system", text(), None]), r.choice([text(), text(), None])) for c in range(300) for t in range(r.randint(1, 7))]
    rows += [(900, 0, "assistant", "long </s> " * 50_000), (901, 1, "user", "same"), (901, 1, "user", "same"), (901, None, "user", "first"),
             (None, 0, "assistant", "no id"), (902, 0, "user", "plain"), (902, 1, "assistant", "also plain")]
    return spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, formatted string"), rows


def in_order(rows):
    found = {}
    for c, t, role, text in sorted(rows, key=lambda x: (-1 if x[0] is None else x[0], -1 if x[1] is None else x[1], x[2] or "", x[3] or "")):
        found.setdefault(c, []).append((role or "", text or ""))
    return found


def test_all_turns_come_back(turns):
    df, rows = turns
    want = in_order(rows)
    got = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(df)).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert {c: r.learned for c, r in got.items()} == {c: [x for role, x in t if role == "assistant"] for c, t in want.items()}
    assert got[902].formatted == "<s>[INST] plain [/INST]also plain</s>"
    assert all(r.formatted[s.start:s.end] + "</s>" == r.formatted[s.start:s.end + 4] for r in got.values() for s in r.loss)


def test_digests_cover_turns_and_learned_texts(turns):
    df, rows = turns
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    for c, t in in_order(rows).items():
        learned = "".join(x for role, x in t if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(t), sha("".join(f"{a}\n{b}\n" for a, b in t)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
    assert chat_format.conversation_digests(df.where("false")).count() == 0
