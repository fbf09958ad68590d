"""Archive object paths: ``<root>/raw/YYYYMMDD/<hour>/<country>/<test dir>/<name>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"raw/([0-9]{8})/"
_TEST_DIR = r"raw/[0-9]{8}/[^/]*/[^/]*/([^/]*)/"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_day(path: Column | str) -> Column:
    """The archive day, the ``YYYYMMDD`` after ``raw/``, as a DATE (NULL when absent)."""
    digits = F.regexp_extract(_c(path), _DAY, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def archive_day_text(path: Column | str) -> Column:
    """The archive day as its ``YYYYMMDD`` text (NULL when absent)."""
    return F.nullif(F.regexp_extract(_c(path), _DAY, 1), F.lit(""))


def test_dir(path: Column | str) -> Column:
    """The test directory: the path segment after the country segment."""
    return F.nullif(F.regexp_extract(_c(path), _TEST_DIR, 1), F.lit(""))


def relative_path(path: Column | str, root: str | None = None) -> Column:
    """``path`` relative to the archive root.

    With ``root`` given, that prefix is removed (a path without it is kept
    whole). Without it, the root is everything before the ``raw/YYYYMMDD/``
    segment, which every archive object path contains.
    """
    p = _c(path)
    if root is None:
        return F.coalesce(F.nullif(F.regexp_extract(p, r"(raw/[0-9]{8}/.*)$", 1), F.lit("")), p)
    return F.when(p.startswith(root), F.substring(p, len(root) + 1, 1 << 30)).otherwise(p)


def absolute_path(source_file: Column | str, root: str) -> Column:
    """The full object URI of a lake ``source_file``."""
    return F.concat(F.lit(root), _c(source_file))
