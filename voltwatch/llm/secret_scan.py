"""Find secrets in texts: patterns first, then a look inside what they hold.

Passwords in assignments, access ids and long hexadecimal digits are reported as they
match. Keys and signed tokens are random-looking base64 or hexadecimal text, and so is much
else; a candidate is therefore decoded and only reported when its inside has the structure
of a key: nested lengths that add up, a version and numbers where they belong, or a token
header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A whole run of token characters before a dot; a signed token can only begin inside one.
BEFORE_DOT = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=\.)")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]*")
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]+)-----END \1-----")
#: White space in a key block, plain or escaped as in JSON strings, and the backslashes of other escapes (``\/``).
KEY_BREAKS = re.compile(r"\\+(?:[nrt]|u000[9adAD])|[\s\\]+")
KEY_BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
KEY_HEX = re.compile(r"[0-9a-fA-F]{64,}")

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
SPANS = "array<struct<kind: string, start: int, end: int>>"
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if their lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: a DER key structure, or an OpenSSH key container."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while at + 4 <= len(data):
            size = int.from_bytes(data[at : at + 4], "big")
            at += 4 + (0 if fields == 3 else size)  # the fourth field is the number of keys
            fields += 1
        return at == len(data) and fields >= 6
    outer = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    if not outer or len(outer) != 1:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:2] == [SEQUENCE, OCTETS]:  # encrypted: algorithm, then the key
        return len(tags) == 2 and bool(der_items(inner[0][1]))
    if tags[0] != INTEGER or inner[0][1] not in (b"\0", b"\1"):
        return False
    numbers = tags.count(INTEGER) == len(tags) and len(tags) >= 6
    return numbers or tags[1] == OCTETS or tags[1:3] == [SEQUENCE, OCTETS]


def _base64(text: str, altchars: bytes | None = None) -> bytes:
    try:
        return base64.b64decode(text.rstrip("=") + "=" * (-len(text.rstrip("=")) % 4), altchars, validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether a dotted base64 text starts with a header that names an algorithm, and holds claims."""
    try:
        header, claims = (json.loads(_base64(part, b"-_")) for part in text.split(".")[:2])
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Spans of signed tokens. Each run of token characters is looked at once, so long texts without dots cost little."""
    done = 0
    if "eyJ" in text:
        for run in BEFORE_DOT.finditer(text):
            start = text.find("eyJ", run.start(), run.end())
            if run.start() >= done and start >= 0 and (m := SIGNED_TOKEN.match(text, start)) and is_signed_token(m[0]):
                done = m.end()
                yield m.span()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the order of KINDS; ends are exclusive."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", a, b) for a, b in _signed_tokens(text)]
    keys = []
    if "PRIVATE KEY" in text:
        keys = [m.span() for m in KEY_BLOCK.finditer(text) if is_private_key(_base64(KEY_BREAKS.sub("", m[2])))]
    for pattern, decoded in ((KEY_BASE64, _base64), (KEY_HEX, lambda x: bytes.fromhex(x) if len(x) % 2 == 0 else b"")):
        keys = sorted(keys)
        starts = [a for a, _ in keys]
        for m in pattern.finditer(text):
            before = bisect_right(starts, m.start())
            if not (before and m.start() < keys[before - 1][1]) and is_private_key(decoded(m[0])):
                keys.append(m.span())
    found += [("private_key", a, b) for a, b in keys]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text or "")])


def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def secret_spans(text: Column | str) -> Column:
    """Spans of secrets, in code points. A null or empty text has none."""
    return F.pandas_udf(_spans, SPANS)(text)


def redacted(text: Column | str) -> Column:
    """The text without its secrets; null stays null."""
    return F.pandas_udf(_redacted, "string")(text)


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets``: the spans of secrets in each text, one row per input row."""
    return documents.select("doc_id", secret_spans("text").alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
