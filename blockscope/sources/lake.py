"""The measurement lake: Snappy Parquet partitioned by date/country/application.

Where a country and application have few rows a day, a new lake can be partitioned by fewer of
these columns (``keys``), which saves a folder and a file for each handful of rows. All functions
here follow the partitioning that they find.

Writes always use dynamic partition overwrite, so a load replaces only the
partitions it writes, and every other app, year and file stays untouched.
``merge_objects`` is the load primitive of every ingestion job: it replaces
exactly the rows of the objects a batch (re)loads, also when late rows land in
older partitions, and survives reruns and replays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.schema import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS


def read_lake(
    spark: SparkSession,
    root: str,
    date_from: str | None = None,
    date_to: str | None = None,
    countries: Iterable[str] | None = None,
    applications: Iterable[str] | None = None,
) -> DataFrame:
    """Read the lake, or a slice of it, with the fixed schema.

    The slice predicates are on partition columns, so they reach the scan as
    ``PartitionFilters`` and only the chosen directories are read. Files that
    vanish during the read are skipped.
    """
    df = (
        spark.read.schema(LAKE_SCHEMA)
        .option("basePath", root)
        .option("ignoreMissingFiles", "true")
        .parquet(root)
    )
    cond: Column | None = None

    def _and(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    if date_from is not None:
        _and(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        _and(F.col("date") <= F.lit(date_to).cast("date"))
    if countries is not None:
        _and(F.col("country").isin(list(countries)))
    if applications is not None:
        _and(F.col("application").isin(list(applications)))
    if cond is not None:
        df = df.where(cond)
    return df.select(*LAKE_COLUMNS)


def lake_exists(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds a written lake (or object index)."""
    try:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(root)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))
    except Exception:
        # Sessions without JVM access (Spark Connect) ask the Parquet reader.
        try:
            spark.read.parquet(root).schema
            return True
        except Exception:
            return False


def lake_keys(spark: SparkSession, root: str, default: Iterable[str] = PARTITION_COLUMNS) -> list[str]:
    """The columns that an existing lake is partitioned by, outermost first; ``default`` while it has no rows."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    keys: list[str] = []
    while folder is not None:
        paths = (entry.getPath() for entry in fs.listStatus(folder) if entry.isDirectory())
        folder = next((path for path in paths if path.getName().split("=")[0] in PARTITION_COLUMNS), None)
        if folder is not None:
            keys.append(folder.getName().split("=")[0])
    return keys or list(default)


def write_lake(df: DataFrame, root: str, tasks: int | None = None, keys: Iterable[str] = PARTITION_COLUMNS) -> None:
    """Write rows into the lake, replacing only the partitions they hold.

    By default the rows are rebalanced on the partition key: AQE then splits a
    hot partition (one country can hold a large share of rows) into several
    files and merges small ones. ``tasks`` deals whole dates over that many tasks
    instead. This suits many dates of tiny partitions, where most of the work is
    to make folders: no two tasks make the same one.

    The first write has nothing to replace. It adds its files in one go, as replacing moves
    partition after partition on the driver. It partitions the lake by ``keys``; later writes keep to that.
    """
    first = not lake_exists(df.sparkSession, root)
    keys = list(keys) if first else lake_keys(df.sparkSession, root, keys)
    rows = as_stored(df.select(*LAKE_COLUMNS))
    if tasks:
        rows = rows.repartition(tasks, "date")
    else:
        rows = rows.hint("rebalance", *keys)
    if len(keys) < len(PARTITION_COLUMNS):
        # Rows of one country and application lie together, so readers of a slice skip the others.
        rows = rows.sortWithinPartitions(*keys, *(c for c in PARTITION_COLUMNS if c not in keys))
    (
        rows.write.partitionBy(*keys)
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "dynamic")
        .mode("append" if first else "overwrite")
        .parquet(root)
    )


def partition_files(spark: SparkSession, root: str, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Per lake partition: n_files, bytes, largest (bytes of its largest file) and n_rows."""
    lake = spark.read.schema(LAKE_SCHEMA).option("basePath", root).parquet(root)
    if date_from is not None:
        lake = lake.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        lake = lake.where(F.col("date") <= F.lit(date_to).cast("date"))
    keys = lake_keys(spark, root)
    files = lake.groupBy(*keys, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"), F.count("*").alias("n"))
    return files.groupBy(*keys).agg(
        F.count("*").alias("n_files"), F.sum("size").alias("bytes"), F.max("size").alias("largest"), F.sum("n").alias("n_rows")
    )


def rows_in_partitions(lake: DataFrame, partitions: DataFrame) -> DataFrame:
    """The rows of ``lake`` that lie in the given partitions."""
    return _null_safe_join(lake, partitions, [c for c in PARTITION_COLUMNS if c in partitions.columns], "left_semi")


def write_sized(
    df: DataFrame,
    root: str,
    keys: list[str],
    rows_per_file: int,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` partitioned by ``keys`` in files of about ``rows_per_file`` rows.

    Each output partition is split into as many buckets as it needs files,
    by a hash of the row, and the buckets are dealt over tasks: a huge
    partition is written by many tasks in parallel, and small ones share a
    task. ``maxRecordsPerFile`` caps any file that a hash collision makes
    larger. With mode ``overwrite`` only partitions with rows are replaced.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_files", F.ceil(F.col("_n") / F.lit(rows_per_file)).cast("int"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 2 * -(-total // rows_per_file))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(sizes[k])
        cond = c if cond is None else cond & c
    salted = (
        df.join(sizes.select(*[F.col(k) for k in keys], "_files"), cond)
        .drop(*[sizes[k] for k in keys])
        .withColumn("_bucket", F.pmod(F.xxhash64(*df.columns), F.col("_files")))
    )
    (
        salted.repartition(tasks, *keys, "_bucket")
        .drop("_files", "_bucket")
        .write.partitionBy(*keys)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", rows_per_file)
        .option("partitionOverwriteMode", "dynamic")
        .mode(mode)
        .parquet(root)
    )


def overwrite_partitions(df: DataFrame, root: str, tasks: int | None = None) -> None:
    """Replace the partitions present in ``df`` (the plain dynamic overwrite)."""
    write_lake(df, root, tasks)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias("_k_" + k) for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r["_k_" + k])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def _checkpoint_folder(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError(
            "lake merges stage their result in the checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return folder


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint directory, for as long as the caller may read it."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that materializes a DataFrame until the block ends.

    A merge reads the partitions it then overwrites. Its result is first written to a new folder under the
    shared checkpoint folder, so a lost executor never re-reads files the commit has already replaced.
    That folder is deleted at the end.
    """
    place = f"{_checkpoint_folder(spark)}/staged-{uuid.uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        path = f"{place}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def clear_partitions(spark: SparkSession, root: str, partitions: DataFrame) -> int:
    """Empty lake partitions that a merge leaves without rows.

    Dynamic overwrite only replaces partitions that receive rows, so a
    partition whose every row was replaced by rows dated elsewhere would keep
    its stale files. Each such partition gets a static-partition ``INSERT
    OVERWRITE`` of no rows through a temporary external table over the lake.
    Returns how many partitions were emptied. Their number is bounded by the
    partitions the reloaded objects touched.
    """
    todo = partitions.collect()
    if not todo:
        return 0
    name = "blockscope_lake_" + uuid.uuid4().hex[:12]
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE_SCHEMA.fields
    )
    keys = lake_keys(spark, root)
    data_cols = [c for c in LAKE_COLUMNS if c not in keys]
    empty = ", ".join(f"CAST(NULL AS {LAKE_SCHEMA[c].dataType.simpleString()}) AS `{c}`" for c in data_cols)
    escaped_root = root.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{escaped_root}'"
    )
    try:
        for row in todo:
            spec = ", ".join(
                f"`{k}` = " + ("NULL" if row[k] is None else "'" + str(row[k]).replace("\\", "\\\\").replace("'", "\\'") + "'")
                for k in keys
            )
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return len(todo)


OBJECT_INDEX = "_objects"


def object_index_path(root: str) -> str:
    """Where the lake keeps its object index (ignored by lake readers: Spark
    skips folders starting with ``_``)."""
    return root.rstrip("/") + "/" + OBJECT_INDEX


def as_stored(df: DataFrame) -> DataFrame:
    """Partition values as the lake stores them: empty text becomes NULL."""
    for c in PARTITION_COLUMNS:
        if c != "date":
            df = df.withColumn(c, F.nullif(F.col(c), F.lit("")))
    return df


def _index_entries(rows: DataFrame) -> DataFrame:
    from blockscope.functions.paths import archive_day_text

    return (
        rows.groupBy("source_file", *PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("day", archive_day_text("source_file"))
    )


def _by_day(spark: SparkSession, entries: DataFrame) -> DataFrame:
    # Index entries are small and spread over many day folders; a fixed hash
    # repartition writes the folders from many tasks at once.
    return entries.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "day")


def build_object_index(spark: SparkSession, root: str) -> None:
    """(Re)build the object index of a lake with one scan of two columns.

    The index holds one row per (source object, partition) with its row
    count, partitioned by the object's archive day, so a load finds the
    partitions holding its objects' old rows without scanning the lake.
    """
    lake = read_lake(spark, root).select("source_file", *PARTITION_COLUMNS)
    (
        _by_day(spark, _index_entries(lake))
        .write.partitionBy("day")
        .mode("overwrite")
        .parquet(object_index_path(root))
    )


def read_object_index(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """Index entries, optionally only of objects from the given archive days."""
    entry = "source_file string, date date, country string, application string, n_rows bigint, day string"
    idx = spark.read.schema(entry).option("basePath", object_index_path(root)).parquet(object_index_path(root))
    if days is not None:
        present = [d for d in days if d is not None]
        cond = F.col("day").isin(present) if present else F.lit(False)
        if any(d is None for d in days):
            cond = cond | F.col("day").isNull()
        idx = idx.where(cond)
    return idx


def _date_filter(dates: list) -> Column:
    present = [d for d in dates if d is not None]
    cond = F.col("date").isin(present) if present else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date").isNull()
    return cond


def rows_of_objects(spark: SparkSession, root: str, sources: DataFrame) -> DataFrame:
    """The lake rows that came from the given objects (column ``source_file``).

    The object index names the dates that hold them; other dates are not read.
    """
    from blockscope.functions.paths import archive_day_text

    if not lake_exists(spark, root):
        return spark.createDataFrame([], LAKE_SCHEMA)
    if not lake_exists(spark, object_index_path(root)):
        build_object_index(spark, root)
    wanted = sources.select("source_file").distinct()
    days = [row["day"] for row in wanted.select(archive_day_text("source_file").alias("day")).distinct().collect()]
    entries = read_object_index(spark, root, days).join(wanted, "source_file", "left_semi")
    dates = [row["date"] for row in entries.select("date").distinct().collect()]
    return read_lake(spark, root).where(_date_filter(dates)).join(wanted, "source_file", "left_semi").select(*LAKE_COLUMNS)


def merge_objects(
    spark: SparkSession,
    root: str,
    new_rows: DataFrame,
    loaded_sources: DataFrame,
    tasks: int | None = None,
    keys: Iterable[str] = PARTITION_COLUMNS,
) -> None:
    """Replace the lake rows of the loaded objects with ``new_rows``.

    Where there is no lake yet, a new one is partitioned by ``keys``.

    ``loaded_sources`` holds one column ``source_file``: every object this
    batch read, including objects that gave no rows (their old rows go).

    1. The object index names the partitions holding old rows of those
       objects; only the index folders of the objects' archive days are read.
    2. Those partitions plus the partitions of the new rows are the touched
       set. The lake is read only for the touched dates (static partition
       filters), semi-joined on all partition columns, the loaded objects'
       old rows dropped and the new rows added.
    3. The result is staged under the checkpoint folder, then the touched
       partitions are overwritten; partitions left without rows are emptied.
    4. The index entries of the loaded objects are replaced likewise.

    Rows of untouched partitions are never read, and a rerun of the same
    batch gives the same lake.
    """
    from blockscope.functions.paths import archive_day_text

    sources = loaded_sources.select("source_file").distinct()
    new = as_stored(new_rows.select(*LAKE_COLUMNS))
    if not lake_exists(spark, root):
        write_lake(new, root, tasks, keys)
        build_object_index(spark, root)
        return
    if not lake_exists(spark, object_index_path(root)):
        build_object_index(spark, root)
    keys = lake_keys(spark, root, keys)
    with staging(spark) as keep:
        sources = keep(sources.withColumn("day", archive_day_text("source_file")))
        days = [r["day"] for r in sources.select("day").distinct().collect()]
        idx = read_object_index(spark, root, days)
        old_parts = idx.join(sources.select("source_file"), "source_file", "left_semi").select(*keys)
        touched = keep(old_parts.unionByName(new.select(*keys)).distinct())
        dates = [r["date"] for r in touched.select("date").distinct().collect()]
        lake = read_lake(spark, root).where(_date_filter(dates))
        in_touched = _null_safe_join(lake, touched, keys, "left_semi")
        kept = in_touched.join(sources.select("source_file"), "source_file", "left_anti")
        merged = keep(kept.unionByName(new))
        emptied = _null_safe_join(touched, merged.select(*keys).distinct(), keys, "left_anti")
        write_lake(merged, root, tasks, keys)
        clear_partitions(spark, root, emptied)
        # Object index: entries of the batch's archive days, loaded objects replaced.
        kept_entries = idx.join(sources.select("source_file"), "source_file", "left_anti")
        entries = keep(kept_entries.select(*_index_entries(new).columns).unionByName(_index_entries(new)))
        (
            _by_day(spark, entries)
            .write.partitionBy("day")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(object_index_path(root))
        )


def partition_values(df: DataFrame) -> DataFrame:
    """The distinct lake partitions of ``df``."""
    return df.select(*PARTITION_COLUMNS).distinct()
