"""Listing the raw archive: one prefix per day, listed by the executors."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.sources import objectio

cloudpickle.register_pickle_by_value(objectio)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size", T.LongType(), True),
        T.StructField("last_modified", T.StringType(), True),
    ]
)


def day_prefixes(spark: SparkSession, start: str, end: str, root: str) -> DataFrame:
    """One ``<root>raw/YYYYMMDD/`` prefix per calendar day, both ends included."""
    root = root if root.endswith("/") else root + "/"
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    return days.select(
        "day", F.concat(F.lit(root + "raw/"), F.date_format("day", "yyyyMMdd"), F.lit("/")).alias("prefix")
    )


def list_prefixes(prefixes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every object under each prefix: full URI, bytes, ISO-8601 modification time.

    Prefixes are spread over ``tasks`` tasks and listed on the executors, so
    thousands of days are listed in parallel instead of page by page on one
    machine. An empty or missing prefix yields nothing; other listing errors
    fail the job.
    """
    spark = prefixes.sparkSession
    n = tasks or max(1, spark.sparkContext.defaultParallelism)
    return prefixes.select("prefix").repartition(n).mapInArrow(objectio.list_objects, LISTING_SCHEMA)


def list_subfolders(prefixes: DataFrame, tasks: int | None = None) -> DataFrame:
    """The folders directly under each prefix (column ``prefix``), listed on
    the executors."""
    spark = prefixes.sparkSession
    n = tasks or max(1, spark.sparkContext.defaultParallelism)
    schema = T.StructType([T.StructField("prefix", T.StringType(), False)])
    return prefixes.select("prefix").repartition(n).mapInArrow(objectio.list_children, schema)
