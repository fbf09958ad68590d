"""Shape of raw JSON text, decided JVM-side without a Python parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Line kinds, in the order the checks apply.
EMPTY = "empty"
INVALID = "invalid_json"
NOT_OBJECT = "not_object"
OBJECT = "object"
OBJECT_ARRAY = "object_array"

#: Spark's reader accepts single quotes and bare NaN unless told otherwise; JSON has neither.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """Empty or white space only."""
    return _c(line).rlike(r"^\s*$")


def is_valid_json(line: Column | str) -> Column:
    """True when the whole text is one JSON value.

    The text has to be the only element of an array, read strictly, and the
    only member of an object. Text after the value could close one of the two
    early, but not both.
    """
    elements = F.from_json(F.concat(F.lit("["), _c(line), F.lit("\n]")), T.ArrayType(T.StringType()), STRICT)
    members = F.json_object_keys(F.concat(F.lit('{"v":'), _c(line), F.lit("\n}")))
    return F.coalesce((F.size(elements) == 1) & (F.size(members) == 1), F.lit(False))


def first_character(line: Column | str) -> Column:
    """The first character that is not white space; it tells objects and arrays from other values."""
    return F.regexp_extract(_c(line), r"^\s*(\S)", 1)


def json_kind(line: Column | str) -> Column:
    """One of ``empty``, ``invalid_json``, ``object``, ``object_array`` or
    ``not_object`` (any other valid JSON value)."""
    text = _c(line)
    head = first_character(text)
    elements = F.from_json(text, T.ArrayType(T.StringType()))
    all_objects = F.forall(elements, lambda e: e.startswith("{"))
    return (
        F.when(is_blank(text), F.lit(EMPTY))
        .when(~is_valid_json(text), F.lit(INVALID))
        .when(head == "{", F.lit(OBJECT))
        .when((head == "[") & F.coalesce(all_objects, F.lit(False)), F.lit(OBJECT_ARRAY))
        .otherwise(F.lit(NOT_OBJECT))
    )
