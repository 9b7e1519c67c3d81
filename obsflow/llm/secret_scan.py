"""Finding and masking credentials in text.

Patterns find assignments, access keys and long hex strings. Further candidates
are reported only if their structure confirms them: base64 and hex runs must
decode to a private key whose nested lengths fit exactly, and signed tokens
must have a readable JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.textbytes import row_slices

#: All kinds, in the order that breaks ties of spans with the same start.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "signed")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_STEMS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_CANDIDATE = re.compile(r"[0-9A-Fa-f]{64,}")
# Lines may be indented, and joined by written-out line ends, as in JSON.
_LINE_END = r"(?:\r?\n[\x20\t]*|(?:\\r)?\\n)"
_BASE64_CANDIDATE = re.compile(rf"(?:[A-Za-z0-9+/]{{60,77}}{_LINE_END})+[A-Za-z0-9+/]+={{0,2}}|[A-Za-z0-9+/]{{40,}}={{0,2}}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_SSH_MAGIC = b"openssh-key-v1\0"

SPANS = "array<struct<kind:string,start:long,end:long>>"
#: Bytes of text that are masked and passed on at once.
SLICE_BYTES = 2 << 20


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill `data` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            length = int.from_bytes(data[at : at + n], "big")
            at += n
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether `data` is a private key in PKCS#1, SEC 1, PKCS#8 or OpenSSH encoding."""
    if data.startswith(_SSH_MAGIC):
        at, fields = len(_SSH_MAGIC), 0
        while at < len(data):
            if fields == 3:  # the number of keys stands between the strings
                at += 4
            if at + 4 > len(data):
                return False
            at += 4 + struct.unpack(">I", data[at : at + 4])[0]
            fields += 1
        return at == len(data) and fields >= 5
    outer = der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = der_items(outer[0][1])
    if not inner or inner[0][0] != 0x02 or inner[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in inner]
    if tags[1:3] == [0x30, 0x04]:
        algorithm = der_items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return len(tags) >= 9 and set(tags[:9]) == {0x02} or tags[1:2] == [0x04] and len(inner[1][1]) >= 16


def _decoded(text: str, alphabet: str = "+/") -> bytes:
    text = re.sub(r"\\[rn]|[\s=]", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=alphabet.encode(), validate=True)
    except binascii.Error:
        return b""


def _is_signed_token(text: str) -> bool:
    try:
        header = json.loads(_decoded(text.split(".")[0], "-_"))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in characters, by start and then by the order of `KINDS`."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(stem in lower for stem in _ASSIGN_STEMS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("key", *m.span()) for m in _HEX_CANDIDATE.finditer(text) if is_private_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))]
    for m in _BASE64_CANDIDATE.finditer(text):
        start = m.start() + (text[max(m.start() - 1, 0)] == "\\")  # the n of a written-out line end before the key
        if is_private_key(_decoded(text[start : m.end()])):
            found.append(("key", start, m.end()))
    found += [("signed", *m.span()) for m in _SIGNED.finditer(text) if _is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None) -> str | None:
    """The text with every secret replaced by the name of its kind; spans that overlap become one."""
    spans = secret_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)])


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for rows in row_slices(batch.column(at), SLICE_BYTES):
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield part.set_column(at, batch.schema.field(at), pa.array(map(masked, part.column(at).to_pylist()), batch.schema.field(at).type))


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `secrets`: kind, start and end of each secret in its text, in code points; empty for a null text."""
    return docs.withColumn("secrets", F.pandas_udf(_spans, SPANS)("text"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` masked and `n_chars` counted anew; a null text stays null."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(_masked, docs.schema).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*docs.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the counts of the three pattern kinds, a digest of their spans, and all spans as kind:start:end.

    Every row of `docs` (doc_id, text) has one; a null or empty text has no
    secrets. Repeated rows are reported one by one, an empty table gives none.
    """
    found = find_secrets(docs.select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
