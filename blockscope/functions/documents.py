"""Search-index documents built from measurement rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.schema import MEASUREMENT_COLUMNS

DEFAULT_INDEX_PREFIX = "measurements"
UNDATED = "undated"


def index_name(date: Column | str = "date", prefix: str = DEFAULT_INDEX_PREFIX) -> Column:
    """``<prefix>-<four-digit year of date>``, or ``<prefix>-undated``."""
    d = F.col(date) if isinstance(date, str) else date
    year = F.date_format(d, "yyyy")
    return F.concat(F.lit(prefix + "-"), F.coalesce(year, F.lit(UNDATED)))


def document(columns: list[str] | None = None) -> Column:
    """Compact JSON of the measurement fields in table order.

    NULL fields are left out, the date is written as ``YYYY-MM-DD`` and
    non-ASCII text is kept as is.
    """
    cols = columns or MEASUREMENT_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def with_documents(df: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    """Add ``index`` and ``doc`` to measurement rows."""
    return df.withColumn("index", index_name("date", prefix)).withColumn("doc", document())


def assign_doc_ids(docs: DataFrame, source: str = "source_file", keep_source: bool = False) -> DataFrame:
    """Give every document a stable, distinct id.

    Rows carry no key and identical rows are real, so the id hashes the
    source object, the document text and the copy's ordinal among identical
    documents of that object. Copies are counted with an aggregation (which
    Spark combines map-side) and expanded again, so even a huge group of
    identical rows never lands on one task as a sorted window would. Reruns
    over the same rows give the same ids, so a retried append overwrites.

    Input: ``index``, ``doc`` and ``source``. Output: ``index``, ``doc_id``,
    ``doc`` with the input's multiplicities, and ``source`` if it is kept.
    """
    counted = docs.groupBy("index", source, "doc").agg(F.count(F.lit(1)).alias("_copies"))
    expanded = counted.select(
        "index",
        source,
        "doc",
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    doc_id = F.substring(
        F.sha2(
            F.concat_ws(
                "\u0001", F.coalesce(F.col(source), F.lit("")), F.col("doc"), F.col("_copy").cast("string")
            ),
            256,
        ),
        1,
        32,
    )
    return expanded.select("index", doc_id.alias("doc_id"), "doc", *([source] if keep_source else []))
