"""Lake rows stored so that any word in them can be looked up.

Two tables lie under the store's root, both in monthly partitions:

* ``rows``: the lake's rows, ordered so that equal values lie together, with Bloom filters on every text column;
* ``values``: which column values hold a word, ordered by word.

A search first finds the values that hold its words, a small sorted look-up. These values then select the rows, and
the Bloom filters let Spark skip the parts of the files that hold none of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.schema import LAKE_COLUMNS, MEASUREMENT_COLUMNS

#: The columns that are searched.
TEXT_COLUMNS = [column for column in MEASUREMENT_COLUMNS if column != "date"]
#: A word that more values hold than this selects rows by the words themselves, as Bloom filters would skip little.
FILTERED_VALUES = 200
#: Bytes of a row group, the unit that a search reads or skips.
ROW_GROUP = 8 * 1024 * 1024


def words(text: Column) -> Column:
    """The words of a text in lower case: longest runs of letters, combining marks and digits of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


def write_word_store(rows: DataFrame, root: str, row_group: int = ROW_GROUP) -> None:
    """Store lake rows for look-up by word, replacing the months that ``rows`` holds and no others.

    After a load, pass the lake's rows of every month that the load touched. Undated rows are a month of their own.
    """
    dated = rows.select(*LAKE_COLUMNS, F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated")).alias("month"))
    ordered = dated.repartitionByRange("month", "resolver_network", "telecommunication_company", "autonomous_system_number")
    writer = ordered.sortWithinPartitions("month", "resolver_network", "telecommunication_company", "autonomous_system_number")
    writer = writer.write.partitionBy("month").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", row_group)
    for column in TEXT_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", "10000")
    writer.mode("overwrite").parquet(f"{root}/rows")
    fields = F.explode(F.array(*(F.struct(F.lit(column).alias("column"), F.col(column).alias("value")) for column in TEXT_COLUMNS)))
    values = dated.select("month", fields.alias("of")).where("of.value is not null").select("month", "of.*").distinct()
    held = values.select("month", F.explode(F.array_distinct(words(F.col("value")))).alias("word"), "column", "value")
    held = held.repartitionByRange("month", "word").sortWithinPartitions("month", "word")
    held.write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{root}/values")


def search_any_field(spark: SparkSession, root: str, text: str = "anycast timeout") -> DataFrame:
    """Every stored row in whose fields all words of ``text`` occur, as often as the lake holds it.

    The words may stand in different fields, in any order and case. A text without words finds nothing.
    """
    found = spark.range(1).select(F.array_distinct(words(F.lit(text))).alias("words")).first()["words"]
    rows, values = spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/values")
    if not found:
        return rows.limit(0).select(*LAKE_COLUMNS)
    for word in found:
        holding = values.where(F.col("word") == word).select("column", "value").distinct().limit(FILTERED_VALUES + 1).collect()
        if not holding:
            return rows.limit(0).select(*LAKE_COLUMNS)
        if len(holding) <= FILTERED_VALUES:
            rows = rows.where(reduce(Column.__or__, (F.col(column) == value for column, value in holding)))
        else:
            rows = rows.where(F.exists(F.array(*TEXT_COLUMNS), lambda field: F.array_contains(words(field), word)))
    return rows.select(*LAKE_COLUMNS)
