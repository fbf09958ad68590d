"""Recover the completely read part of a broken JSON line.

A truncated or otherwise broken line still yields one record holding every
value that was read completely before the first error. Spark's JSON reader
only keeps such values when the error falls inside a nested object, so broken
lines (a small share of the archive) go through this helper, which rewrites
the readable prefix as valid JSON for the ordinary schema-directed parse.
"""

from __future__ import annotations

import json
import re

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_WS = " \t\n\r"
_LITERALS = {"true": True, "false": False, "null": None}
_MISSING = object()


class _Cut(Exception):
    """Parsing stopped; ``partial`` is the container read so far, if any."""

    def __init__(self, partial=_MISSING):
        super().__init__()
        self.partial = partial


class _Number(str):
    """A number kept as its source text."""


def _ws(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def _string(s: str, i: int):
    # s[i] is the opening quote; json.decoder's scanner validates escapes.
    try:
        return json.decoder.scanstring(s, i + 1, True)
    except (ValueError, IndexError):
        raise _Cut() from None


def _value(s: str, i: int):
    i = _ws(s, i)
    if i >= len(s):
        raise _Cut()
    c = s[i]
    if c == "{":
        obj: dict = {}
        i = _ws(s, i + 1)
        if i < len(s) and s[i] == "}":
            return obj, i + 1
        while True:
            i = _ws(s, i)
            if i >= len(s) or s[i] != '"':
                raise _Cut(obj)
            try:
                key, i = _string(s, i)
            except _Cut:
                raise _Cut(obj) from None
            i = _ws(s, i)
            if i >= len(s) or s[i] != ":":
                raise _Cut(obj)
            try:
                v, i = _value(s, i + 1)
            except _Cut as cut:
                if cut.partial is not _MISSING:
                    obj[key] = cut.partial
                raise _Cut(obj) from None
            obj[key] = v
            i = _ws(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "}":
                return obj, i + 1
            raise _Cut(obj)
    if c == "[":
        arr: list = []
        i = _ws(s, i + 1)
        if i < len(s) and s[i] == "]":
            return arr, i + 1
        while True:
            try:
                v, i = _value(s, i)
            except _Cut as cut:
                if cut.partial is not _MISSING:
                    arr.append(cut.partial)
                raise _Cut(arr) from None
            arr.append(v)
            i = _ws(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "]":
                return arr, i + 1
            raise _Cut(arr)
    if c == '"':
        return _string(s, i)
    for text, val in _LITERALS.items():
        if s.startswith(text, i):
            return val, i + len(text)
    m = _NUMBER.match(s, i)
    # A number running into the end of the text may have been cut short.
    if m and m.end() < len(s):
        return _Number(m.group(0)), m.end()
    raise _Cut()


def _dump(v) -> str:
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    if isinstance(v, _Number):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def salvage_record(text: str | None) -> str | None:
    """JSON text of the record a broken line still gives.

    The result is an object holding the values read completely before the
    first error (containers keep their complete members), or ``null`` when
    nothing object-like was read. A broken array yields its first element,
    since a broken line gives one record.
    """
    if text is None:
        return None
    try:
        value, _ = _value(text, 0)
    except _Cut as cut:
        value = None if cut.partial is _MISSING else cut.partial
    if isinstance(value, list):
        value = value[0] if value and isinstance(value[0], dict) else None
    if not isinstance(value, dict):
        return "null"
    return _dump(value)


def salvage_series(lines):
    """Vectorized form for a pandas UDF: NULL in, NULL out."""
    return lines.map(salvage_record, na_action="ignore")
