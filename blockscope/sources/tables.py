"""A folder of Parquet tables, one ``<name>.parquet`` per table.

The measurement work reads five tables:

* ``archive_lines`` -- raw lines of the archive's objects (path, line_no, line);
* ``object_listing`` -- one listing of the archive (path, size, last_modified);
* ``measurement_lake`` -- the measurement table as last stored;
* ``loaded_files`` -- the log of objects already loaded (path, batch_id, loaded_at);
* ``index_docs`` -- documents already in the search index (index, doc_id, doc).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_LINES = "archive_lines"
OBJECT_LISTING = "object_listing"
MEASUREMENT_LAKE = "measurement_lake"
LOADED_FILES = "loaded_files"
INDEX_DOCS = "index_docs"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the archive's objects."""
    return read_table(spark, folder, ARCHIVE_LINES)


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OBJECT_LISTING)


def lake(spark: SparkSession, folder: str) -> DataFrame:
    """The measurement table in lake column order, whether stored flat or as
    a Hive-partitioned folder (whose partition columns come last on read)."""
    from blockscope.schema import LAKE_COLUMNS

    return read_table(spark, folder, MEASUREMENT_LAKE).select(*LAKE_COLUMNS)


def loaded(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOADED_FILES)


def index_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INDEX_DOCS)
