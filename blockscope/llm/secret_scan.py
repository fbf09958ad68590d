"""Secrets in texts: plain ones by their form, weak ones by the company they keep.

A short password, an unlabelled random string or a user name alone is no finding. Together they
open a door: a weak secret is reported, with its parts, if an access identifier and an endpoint
stand within the same scope, or an access key id, which names its service itself.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters between the parts of one credential.
SCOPE = 200

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Rest of a value, up to the next parameter of a URL.
REST = r"""(?:[^\s"',;&]|&(?![\w.-]++=))*+"""
#: User and password of a URL stand between ``://`` and ``@``.
USER, PASSWORD = r"""[^\s"'<>/:@;?\#]++""", r"""[^\s"'<>/@;?\#]++"""

#: Parts that count only together: (kind, pattern). Group 1 is the part itself, however long it is.
WEAK_SECRET = re.compile(
    r"""(?i:\b(?:aws_)?(?:pass(?:word|wd|phrase)?|pwd|pw|secret(?:_?(?:access_?)?key)?|token|api_?key|auth|credentials?))["']?\x20{0,3}[:=]\x20{0,3}["']?([^\s"',;]{4}""" + REST + r""")"""
    r"""|(?<![\w+/=.-])((?=[A-Za-z+/]{0,19}[0-9])(?=[a-z0-9+/]{0,19}[A-Z])[A-Za-z0-9+/]{20,}+={0,2})(?![\w+/=.-])"""
    r"""|://""" + USER + ":(" + PASSWORD + ")@",
    re.ASCII,
)
IDENTIFIER = re.compile(
    r"""(?i:\b(?:user(?:_?name|_?id)?|login|account|client_?id|(?:access_?)?key_?id))["']?\x20{0,3}[:=]\x20{0,3}["']?([^\s"',;]{2}""" + REST + r""")|\b(AKIA[A-Z0-9]{4,})"""
    r"""|://(""" + USER + "):" + PASSWORD + "@",
    re.ASCII,
)
ENDPOINT = re.compile(
    r"""\b([a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{3,}+)|(?i:\b(?:host(?:name)?|server|endpoint|url))["']?\x20{0,3}[:=]\x20{0,3}["']?([^\s"',;]{3,}+)""",
    re.ASCII,
)

Span = tuple[int, int, str]
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "linked_secret", "linked_identifier", "linked_endpoint")

FOUND = T.StructType([
    *(T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS),
    T.StructField("n_linked", T.LongType()),
    T.StructField("base_sha256", T.StringType()),
    T.StructField("spans", T.StringType()),
])


def plain_secrets(text: str) -> list[Span]:
    """Labelled values of eight or more characters, access key ids and long hexadecimal strings."""
    spans = [(*found.span(), "assign") for found in ASSIGN.finditer(text) if len(found[1]) >= 8]
    return spans + [(*found.span(), kind) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for found in pattern.finditer(text)]


def _parts(pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    return [found.span(found.lastindex) for found in pattern.finditer(text)]


def _nearest(parts: list[tuple[int, int]], starts: list[int], span: tuple[int, int], scope: int) -> tuple[int, int] | None:
    """The closest part that neither overlaps ``span`` nor is more than ``scope`` characters away."""
    after = bisect_left(starts, span[0])
    gaps = [(max(part[0] - span[1], span[0] - part[1]), part) for part in parts[max(0, after - 2) : after + 2]]
    return min((found for found in gaps if 0 <= found[0] <= scope), default=(0, None))[1]


def _around(parts: list[tuple[int, int]], starts: list[int], span: tuple[int, int]) -> tuple[int, int] | None:
    """The part that begins before ``span`` and contains it, such as the URL that a password stands in."""
    before = bisect_left(starts, span[0]) - 1
    return parts[before] if before >= 0 and parts[before][1] >= span[1] else None


def linked_credentials(text: str, scope: int = SCOPE) -> list[Span]:
    """Weak secrets with an identifier and an endpoint in reach, and those parts.

    An access key id tells which service it opens, so its secret key needs no endpoint. The lists are in
    text order, and each secret looks up its neighbours by binary search.
    """
    secrets = _parts(WEAK_SECRET, text)
    identifiers = _parts(IDENTIFIER, text) if secrets else []
    if not identifiers:
        return []
    endpoints = _parts(ENDPOINT, text)
    key_ids = [part for part in identifiers if text.startswith("AKIA", part[0])]
    identifier_starts, endpoint_starts, key_starts = ([part[0] for part in parts] for parts in (identifiers, endpoints, key_ids))
    spans = set()
    for secret in secrets:
        identifier = _nearest(identifiers, identifier_starts, secret, scope)
        endpoint = _around(endpoints, endpoint_starts, secret) or _nearest(endpoints, endpoint_starts, secret, scope)
        if identifier and endpoint:
            spans |= {(*secret, "linked_secret"), (*identifier, "linked_identifier"), (*endpoint, "linked_endpoint")}
        elif key_id := _nearest(key_ids, key_starts, secret, scope):
            spans |= {(*secret, "linked_secret"), (*key_id, "linked_identifier")}
    return list(spans)


def _joined(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def secrets_in(text: Column, scope: int = SCOPE) -> Column:
    """Counts and spans of the secrets of a text; null texts count as empty.

    Spans are written ``kind:start:end``, in code points with an exclusive end, by start.
    """

    @F.arrow_udf(returnType=FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in (value.as_py() or "" for value in texts):
            plain, linked = plain_secrets(text), linked_credentials(text, scope)
            counts = {f"n_{kind}": sum(span[2] == kind for span in plain) for kind in BASE_KINDS}
            digest = hashlib.sha256(_joined(plain).encode()).hexdigest()
            rows.append(counts | {"n_linked": len(linked), "base_sha256": digest, "spans": _joined(plain + linked)})
        kind = pa.struct([(field.name, pa.string() if field.dataType == T.StringType() else pa.int64()) for field in FOUND])
        return pa.array(rows, kind)

    return scan(text)


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, n_linked, base_sha256 and spans.

    ``base_sha256`` covers the plain secrets only. Every row of ``docs`` gives one row, also with a
    null id or text; other columns are not read. No text leaves its task.
    """
    return docs.select("doc_id", secrets_in(F.col("text"), scope).alias("found")).select("doc_id", "found.*")
