"""Find credentials in texts and mask them.

Three patterns count on their own: assignments to a secret's usual names, cloud access keys
and long runs of hex digits. Many credentials have several parts, none of which proves
anything alone: an account or client id, an opaque key, the host they belong to. Such weak
candidates are reported only when a complementary part lies within the same scope, found by
joining the sorted positions of the parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SCOPE_CHARS = 200
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Weak parts: an identifier by name, an opaque key by its mix of characters, an endpoint.
IDENTIFIER = re.compile(r"""(?:client_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{3,})""",
                        re.IGNORECASE | re.ASCII)
IDENTIFIER_NAMES = ("client", "account", "user", "login")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+", re.ASCII)
KINDS = ("assign", "access", "hex", "identifier", "opaque", "endpoint")
#: What each weak part needs nearby.
COMPLEMENTS = {"identifier": ("assign", "hex", "opaque"), "opaque": ("access", "identifier", "endpoint"),
               "endpoint": ("assign", "access", "opaque")}

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that count on their own; ends are exclusive."""
    found, lower = [], text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def _weak_parts(text: str) -> list[Span]:
    found, lower = [], text.lower()
    if any(name in lower for name in IDENTIFIER_NAMES):
        found += [(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        found += [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    return found + [(*m.span(), "opaque") for m in OPAQUE.finditer(text)
                    if re.search("[0-9]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0])]


def find_spans(text: str | None, scope: int = SCOPE_CHARS) -> list[Span]:
    """All reported spans by start, then kind; a null text has none.

    A weak part is kept when a complementary one does not overlap it and at most ``scope``
    characters lie between the two, however long they are.
    """
    if not text:
        return []
    strong = strong_spans(text)
    # A weak part never stands without an opaque or a strong one, so most texts end here.
    weak = _weak_parts(text) if strong or OPAQUE.search(text) else []
    # Spans of one kind never overlap, so their starts and ends are both in order.
    starts: dict[str, list[int]] = {kind: [] for kind in KINDS}
    ends: dict[str, list[int]] = {kind: [] for kind in KINDS}
    for start, end, kind in sorted(strong + weak):
        starts[kind].append(start)
        ends[kind].append(end)

    def linked(part: Span) -> bool:
        for kind in COMPLEMENTS[part[2]]:
            before = bisect_right(ends[kind], part[0]) - 1
            after = bisect_left(starts[kind], part[1])
            if before >= 0 and part[0] - ends[kind][before] <= scope:
                return True
            if after < len(starts[kind]) and starts[kind][after] - part[1] <= scope:
                return True
        return False

    covered = {(start, end) for start, end, _ in strong}
    kept = [part for part in weak if part[:2] not in covered and linked(part)]
    return sorted(strong + kept, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with each run of overlapping spans replaced by ``[kind]`` of its first."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                  T.StructField("kind", T.StringType())]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         scope: int = SCOPE_CHARS) -> DataFrame:
    """Columns: the id and spans (array of start, end, kind), one row per document.

    Positions are code points. Null and empty texts have no spans; texts are read whole.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), span)) for span in find_spans(text.as_py(), scope)]
                     for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=[id_col, "spans"])

    schema = T.StructType([docs.schema[id_col], T.StructField("spans", SPANS)])
    return docs.select(id_col, text_col).mapInArrow(read, schema)


def masked_documents(docs: DataFrame, text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """All documents with their credentials masked; columns and other values as in ``docs``."""
    at = docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [mask(text, find_spans(text, scope)) for text in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(rewrite, docs.schema)
