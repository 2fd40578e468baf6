"""Secrets in text: credentials by their form, and keys and tokens confirmed by their structure.

Anything can look like base64. A candidate is reported as a key or token only if it
decodes to one: nested lengths that add up, a key type, or a signed token's header.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_table

Span = tuple[str, int, int]
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}+")
#: A JSON object in base64 starts with "ey", or with "ew" if a line break follows its brace.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{6,}+\.[A-Za-z0-9_-]{2,}+\.[A-Za-z0-9_-]*+")
#: Line breaks as such, or escaped as in JSON.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)"
_BREAKS = re.compile(_BREAK)
_ENCODED = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/_-])(?!(?<=\\)n))[A-Za-z0-9+/_-]{40,}+={0,2}")
_NEXT_LINE = re.compile(_BREAK + r"[\x20\t]*([A-Za-z0-9+/_-]++={0,2})")
_PEM_HEADER = re.compile(r"(?:Proc-Type|DEK-Info):[\x20\t]*\S+|^[\x20\t]*[A-Za-z][A-Za-z0-9-]*+:.*$", re.MULTILINE)
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
_ARMOUR = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]{1,40})-----")


def form_spans(text: str) -> list[Span]:
    """Assigned credentials, access key ids and long hexadecimal runs, by place."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents that fill ``data`` exactly, or nothing."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def key_kind(data: bytes) -> str | None:
    """``private_key`` or ``public_key`` if the bytes are an encoded key, by its nested parts."""
    if data.startswith(b"openssh-key-v1\0"):
        return "private_key"
    if data[:4] == b"\0\0\0" + data[3:4] and data[4:8] in (b"ssh-", b"ecds"):
        return "public_key" if len(data) > 4 + data[3] + 4 else None
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return None
    parts = _der_items(outer[0][1]) or []
    tags = [t for t, _ in parts]
    named = _der_items(next((c for t, c in parts if t == 0x30), b"")) or []
    algorithm = [t for t, _ in named]
    if len(tags) >= 9 and set(tags) <= {0x02, 0x30} or tags[:3] == [0x02, 0x30, 0x04] and algorithm[:1] == [0x06] or tags[:2] == [0x02, 0x04]:
        return "private_key"
    if tags == [0x30, 0x04] and algorithm[:1] == [0x06] and named[0][1].startswith(_PASSWORD_BASED):
        return "private_key"
    if tags == [0x02] * 6 and parts[0][1] == b"\0" and len(parts[1][1]) >= 64:
        return "private_key"
    if tags == [0x30, 0x03] and algorithm[:1] == [0x06] or tags == [0x02, 0x02] and len(parts[0][1]) >= 64 and len(parts[1][1]) <= 8:
        return "public_key"  # a modulus and a small exponent; a signature has two large numbers
    return None


def _decoded(text: str) -> bytes:
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _is_signed_token(text: str) -> bool:
    header = _decoded(text.split(".", 1)[0])
    if not header.startswith(b"{"):
        return False
    try:
        return "alg" in json.loads(header)
    except (ValueError, RecursionError):
        return False


def _armoured_kind(label: str, body: str) -> str | None:
    """The kind of key between two armour lines, whatever headers and line breaks it has."""
    body = _BREAKS.sub("\n", body)
    data = _decoded("".join(_PEM_HEADER.sub("", body).split()))
    if "DEK-Info:" in body and label.endswith("PRIVATE KEY"):
        # The cipher hides the nested parts, but it works in whole blocks.
        return "private_key" if data and len(data) % 8 == 0 else None
    return _content_kind(data)


def _armoured_spans(text: str) -> list[Span]:
    lines = list(_ARMOUR.finditer(text)) if "-----BEGIN " in text else []
    ends: dict[str, list[re.Match]] = {}
    for line in reversed(lines):
        if line[1] == "END":
            ends.setdefault(line[2], []).append(line)
    found, at = [], 0
    for line in lines:
        if line[1] == "END" or line.start() < at:
            continue
        later = ends.get(line[2], [])
        while later and later[-1].start() < line.end():
            later.pop()
        if later:
            at = later[-1].end()
            if kind := _armoured_kind(line[2], text[line.end():later[-1].start()]):
                found.append((kind, line.start(), at))
    return found


def _content_kind(data: bytes) -> str | None:
    """The kind of key that decoded bytes are, or hold as armoured text; a private one counts first."""
    if b"-----BEGIN " in data:
        return min((k for k, _, _ in _armoured_spans(data.decode("latin-1"))), default=None)
    return key_kind(data)


def _encoded_spans(text: str) -> Iterator[Span]:
    """Keys in base64 without armour, on one line or wrapped over lines of one width."""
    at = 0
    while m := _ENCODED.search(text, at):
        at, lines, ends = m.end(), [m[0]], [m.end()]
        while len(lines[-1]) == len(m[0]) and (more := _NEXT_LINE.match(text, ends[-1])) and len(more[1]) <= len(m[0]):
            lines.append(more[1])
            ends.append(more.end())
        # The last line can be a word of the text that follows.
        for n in (len(lines), len(lines) - 1):
            if n and (kind := _content_kind(_decoded("".join(lines[:n])))):
                at = ends[n - 1]
                yield kind, m.start(), at
                break
        else:
            at = ends[max(len(lines) - 2, 0)]
            for line, end in zip(lines, ends):
                if len(line) >= 40 and (kind := _content_kind(_decoded(line))):
                    yield kind, end - len(line), end


def confirmed_spans(text: str, hex_runs: list[Span]) -> list[Span]:
    """Signed tokens and encoded keys, by place."""
    found = [("signed_token", m.start(), m.end()) for m in _SIGNED.finditer(text) if _is_signed_token(m[0])]
    armoured = _armoured_spans(text)
    found += armoured
    starts = [a for _, a, _ in armoured]
    inside = lambda s: bool(k := bisect_right(starts, s)) and s < armoured[k - 1][2]
    found += [s for s in _encoded_spans(text) if not inside(s[1])]
    for s, e in {(s, e) for _, s, e in hex_runs} | {m.span() for m in _ANY_HEX.finditer(text)}:
        if (e - s) % 2 == 0 and not inside(s) and (kind := _content_kind(bytes.fromhex(text[s:e]))):
            found.append((kind, s, e))
    return sorted(set(found), key=lambda s: (s[1], s[0]))


def _describe(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secrets in every whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of these as
    ``kind:start:end`` by place, comma-joined), spans (the same with confirmed keys and
    tokens, by place) and n_confirmed. Places count code points. One row per row; a null
    text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = form_spans(text)
                more = confirmed_spans(text, [s for s in base if s[0] == "hex"])
                together = sorted(base + more, key=lambda s: (s[1], (*KINDS, s[0]).index(s[0]), s[0]))
                rows.append((*(sum(s[0] == k for s in base) for k in KINDS),
                             hashlib.sha256(_describe(base).encode()).hexdigest(), _describe(together), len(more)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_confirmed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return find_secrets(read_table(spark, folder, "documents"))
