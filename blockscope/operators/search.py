"""Look measurements up, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.schema import LAKE_COLUMNS


def search_measurements(
    df: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    limit: int = 100,
    **equals: str,
) -> DataFrame:
    """Rows equal to every ``equals`` value, dated within the range, newest first.

    Ties on the date are broken on all remaining columns (ascending, NULLs
    first), so the answer is deterministic. Filters on partition columns
    reach the scan; ``orderBy(...).limit(k)`` runs as a per-task top-k.
    """
    cond = F.col("date").isNotNull()
    if date_from is not None:
        cond = cond & (F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(date_to).cast("date"))
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    rest = [F.col(c).asc_nulls_first() for c in LAKE_COLUMNS if c != "date"]
    return df.where(cond).orderBy(F.col("date").desc(), *rest).limit(limit)
