"""Loading the lake: manifests, bulk and daily loads, catch-up, reloads,
re-indexing, compaction and the daily serving table.

Every load ends in ``merge_objects``: the rows of the objects a load reads
replace exactly those objects' earlier rows, wherever their dates put them,
so reruns, replays and late measurements never duplicate or lose rows.
``archive`` is any raw-line source with ``objects(paths)`` and
``list_day(day, test)`` (``LineTable`` or ``ObjectStore``); ``index`` is a
``BulkFeed`` for a search engine or a ``DocumentStore``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.functions.paths import archive_day, relative_path, test_dir
from blockscope.operators.index import after_changes, export_documents, index_changes, index_differences
from blockscope.operators.sketches import network_summaries
from blockscope.operators.summary import gold_daily
from blockscope.schema import APPS, DAILY_ORDER, PARTITION_COLUMNS
from blockscope.sources.archive import lake_rows, normalize_lines
from blockscope.sources.index_sink import BulkFeed, DocumentStore, bulk_lines, delete_by_query_lines, delete_lines, write_bulk_ndjson
from blockscope.sources.lake import as_stored, lake_keys, merge_objects, partition_files, read_lake, rows_in_partitions, stage, staging, write_sized
from blockscope.sources.manifest import OBJECT_SUFFIX, manifest_rows, read_manifest, read_manifests, write_manifests


def yesterday_utc() -> str:
    """Yesterday's date in UTC as ``YYYYMMDD``: the daily run's default day."""
    d = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    return d.strftime("%Y%m%d")


def _day_text(day: str | dt.date) -> str:
    if isinstance(day, dt.date):
        return day.strftime("%Y%m%d")
    return day.replace("-", "")


def extract_file_manifests(
    listing: DataFrame,
    manifest_root: str,
    years: Iterable[int] = range(2020, 2026),
    tests: Iterable[str] | None = None,
) -> DataFrame:
    """List each year's objects per test and write one manifest per group.

    Returns the manifest rows (year, test, path, size, last_modified).
    """
    from blockscope.schema import ALL_TEST_DIRS

    years, tests = list(years), list(tests or ALL_TEST_DIRS)
    rows = manifest_rows(listing, years, tests)
    write_manifests(rows, manifest_root, years, tests)
    return rows


def _load(
    spark: SparkSession,
    lake_root: str,
    lines: DataFrame,
    objects: DataFrame,
    apps: Iterable[str],
    archive_root: str | None,
    index: BulkFeed | DocumentStore | None,
    keys: Iterable[str] = PARTITION_COLUMNS,
) -> None:
    """Normalize ``lines`` of ``objects`` and merge them into the lake.

    ``objects`` (column ``path``) are all objects the load read, including
    ones without lines. The new rows are persisted once and feed both the
    index and the lake, so the raw lines are parsed a single time.
    """
    if objects.isEmpty():
        return
    rows = as_stored(lake_rows(normalize_lines(lines, archive_root, apps=list(apps))))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sources = objects.select(relative_path("path", archive_root).alias("source_file"))
        if index is not None:
            index.write(export_documents(rows, keep_source=True), replaced=sources)
        merge_objects(spark, lake_root, rows, sources, keys=keys)
    finally:
        rows.unpersist()


def bulk_ingest(
    spark: SparkSession,
    archive,
    manifest_root: str,
    lake_root: str,
    year: int,
    test: str,
    archive_root: str | None = None,
) -> None:
    """Load one year of one app, as listed in that year's manifest."""
    paths = read_manifest(spark, manifest_root, year, test).distinct()
    _load(spark, lake_root, archive.objects(paths), paths, [test], archive_root, None)


def backfill_year(
    spark: SparkSession,
    archive,
    manifest_root: str,
    lake_root: str,
    year: int,
    apps: Iterable[str] = tuple(APPS),
    archive_root: str | None = None,
) -> None:
    """Load one year of several apps from their manifests in one job.

    A path listed twice is read once. Does not write to the index.
    """
    apps = list(apps)
    paths = read_manifests(spark, manifest_root, year, apps)
    _load(spark, lake_root, archive.objects(paths), paths, apps, archive_root, None)


def ingest_day(
    spark: SparkSession,
    archive,
    lake_root: str,
    index: BulkFeed | DocumentStore | None,
    day: str | dt.date | None,
    test: str,
    archive_root: str | None = None,
) -> None:
    """Load one archive day of one app into the index and the lake.

    Objects are those under ``raw/<day>/*/*/<test>/``; each is opened once. One
    that has become empty loses its earlier rows. A day without objects
    changes nothing and is not an error.
    """
    with staging(spark) as keep:
        objects = keep(archive.list_day(_day_text(day or yesterday_utc()), test))
        _load(spark, lake_root, archive.objects(objects), objects, [test], archive_root, index)


def daily_refresh(
    spark: SparkSession,
    archive,
    lake_root: str,
    index: BulkFeed | DocumentStore | None,
    day: str | dt.date | None = None,
    order: Iterable[str] = tuple(DAILY_ORDER),
    archive_root: str | None = None,
) -> None:
    """Run the daily load of every app for one day, in the scheduled order.

    An app without objects that day neither fails nor stops the others.
    """
    for test in order:
        ingest_day(spark, archive, lake_root, index, day, test, archive_root)


def last_loaded_day(loaded: DataFrame) -> dt.date | None:
    """The latest archive day among the paths of a file log."""
    return loaded.select(F.max(archive_day("path"))).first()[0]


def log_objects(
    objects: DataFrame, log_root: str, run_date: dt.date, log_epoch: str = "2019-01-01", loaded_at: dt.datetime | None = None
) -> None:
    """Append loaded objects to the file log: path, batch_id (days from ``log_epoch`` to the run), loaded_at, last_modified.

    ``last_modified`` is what the listing said when the object was loaded, or null.
    """
    modified = F.col("last_modified") if "last_modified" in objects.columns else F.lit(None).cast("string")
    number = (run_date - dt.date.fromisoformat(log_epoch)).days
    time = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    rows = objects.select("path", F.lit(number).cast("bigint").alias("batch_id"), time.alias("loaded_at"), modified.alias("last_modified"))
    rows.write.mode("append").parquet(log_root)


def catch_up_missed_days(
    spark: SparkSession,
    archive,
    lake_root: str,
    index: BulkFeed | DocumentStore | None,
    loaded: DataFrame,
    end_day: str | dt.date | None = None,
    log_root: str | None = None,
    archive_root: str | None = None,
    log_epoch: str = "2019-01-01",
) -> list[str]:
    """Load every archive day after the last loaded one, up to ``end_day``.

    One daily refresh per missed day. The archive is asked once which days
    in the range hold objects, so days without objects are skipped without
    a load. The objects of each day are appended to the file log at
    ``log_root`` when given, as (path, batch_id, loaded_at) with the run
    numbered in days from ``log_epoch`` to the run date (the day after the
    archive day). Returns the days loaded.
    """
    end = _day_text(end_day or yesterday_utc())
    last = last_loaded_day(loaded)
    if last is None:
        raise ValueError("the file log is empty: nothing marks the last loaded day")
    start = (last + dt.timedelta(days=1)).strftime("%Y%m%d")
    done = []
    for day in archive.days_with_objects(start, end) if start <= end else []:
        daily_refresh(spark, archive, lake_root, index, day, archive_root=archive_root)
        if log_root is not None:
            run_date = dt.datetime.strptime(day, "%Y%m%d").date() + dt.timedelta(days=1)
            for test in DAILY_ORDER:
                log_objects(archive.list_day(day, test), log_root, run_date, log_epoch)
        done.append(day)
    return done


#: A complete ISO-8601 time with its offset.
_FULL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)$"


def due_objects(listing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed objects of the four apps that were never loaded or have changed since: path, last_modified.

    An object has changed if the listing gives it a later time than its latest load, or no valid time. A log
    that keeps the ``last_modified`` of each load settles the matter where the text is still the same.
    """
    known = F.col("last_modified") if "last_modified" in loaded.columns else F.lit(None).cast("string")
    latest = loaded.select("path", "loaded_at", known.alias("seen")).groupBy("path").agg(
        F.max("loaded_at").alias("loaded_at"), F.max_by("seen", "loaded_at").alias("seen")
    )
    modified = F.when(F.col("last_modified").rlike(_FULL_TIME), F.try_to_timestamp("last_modified"))
    changed = F.coalesce(modified > F.col("loaded_at"), F.lit(True)) & ~F.col("seen").eqNullSafe(F.col("last_modified"))
    objects = listing.where(F.col("path").endswith(OBJECT_SUFFIX) & test_dir("path").isin(list(APPS)))
    objects = objects.groupBy("path").agg(F.max("last_modified").alias("last_modified"))
    return objects.join(latest, "path", "left").where(F.col("loaded_at").isNull() | changed).select("path", "last_modified")


def sync_lake_with_archive(
    spark: SparkSession,
    archive,
    lake_root: str,
    index: BulkFeed | DocumentStore | None,
    listing: DataFrame,
    log_root: str,
    archive_root: str | None = None,
) -> DataFrame:
    """Load every listed object that the file log lacks or that changed since its last load.

    The objects' rows and documents replace their earlier ones; an object without lines loses them. The log
    at ``log_root`` gets the objects with the time at which the load began, so whatever changes meanwhile is
    due again, while a second run over the same listing finds nothing. Returns the loaded objects.
    """
    began = dt.datetime.now(dt.timezone.utc)
    due = stage(due_objects(listing, spark.read.option("mergeSchema", "true").parquet(log_root)))
    if not due.isEmpty():
        _load(spark, lake_root, archive.objects(due), due, list(APPS), archive_root, index)
        log_objects(due, log_root, began.date(), loaded_at=began)
    return due


def sync_search_index(lake: DataFrame, docs: DataFrame, out_root: str) -> DataFrame:
    """Bring a search index in line with the lake; returns its differences (index, doc, action, copies).

    ``docs`` is an export of the index. Three folders are written to ``out_root``:

    * ``bulk``: the bulk-API body that deletes surplus documents by id and adds missing ones;
    * ``delete_by_query``: requests that remove surplus documents without an id of their own;
    * ``documents``: the index as it is after both. Compared with the lake again, it shows no difference.
    """
    differences = stage(index_differences(lake, docs))
    with staging(docs.sparkSession) as keep:
        added, removed, by_content = (keep(part) for part in index_changes(lake, docs))
        delete_lines(removed).unionByName(bulk_lines(added)).write.text(f"{out_root}/bulk")
        delete_by_query_lines(by_content).write.text(f"{out_root}/delete_by_query")
        after_changes(docs, added, removed, by_content).write.partitionBy("index").parquet(f"{out_root}/documents")
    return differences


def reload_objects(
    spark: SparkSession,
    archive,
    lake_root: str,
    index: BulkFeed | DocumentStore | None,
    paths: DataFrame,
    archive_root: str | None = None,
) -> None:
    """Reload chosen objects, replacing exactly their rows in the lake.

    An object without lines removes its old rows. The objects' index documents
    are replaced as well.
    """
    objects = paths.select("path").distinct()
    _load(spark, lake_root, archive.objects(objects), objects, list(APPS), archive_root, index)


def quarantine_exists(spark: SparkSession, root: str) -> bool:
    """Whether a quarantine table was written at ``root`` before."""
    try:
        return bool(spark.read.parquet(root).columns)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def quarantine_and_load(
    spark: SparkSession,
    lines: DataFrame,
    quarantine_root: str,
    lake_root: str,
    index: BulkFeed | DocumentStore | None = None,
    archive_root: str | None = None,
    keys: Iterable[str] = PARTITION_COLUMNS,
) -> DataFrame:
    """Set bad raw lines aside with their reason, then load the clean ones.

    Bad lines (empty, invalid JSON, not an object, bad time, no test name) are
    written to their own Parquet table (``path``, ``line_no``, ``line``,
    ``reason``), replacing the entries of the objects this run covers; the
    clean lines of the same objects are merged into the lake, a new one
    partitioned by ``keys``. Returns the quarantined lines.
    """
    from blockscope.operators.rawquality import split_quarantine

    bad, good = split_quarantine(lines)
    bad = bad.select("path", "line_no", "line", "reason")
    objects = lines.select("path").distinct()
    entries = bad.withColumn("day", archive_day("path"))
    with staging(spark) as keep:
        if quarantine_exists(spark, quarantine_root):
            # The other objects of the days this run touches keep their entries.
            days = entries.select("day").distinct()
            kept = spark.read.parquet(quarantine_root).join(days, "day", "left_semi").join(objects, "path", "left_anti")
            entries = keep(entries.unionByName(kept))
        (
            entries.write.partitionBy("day")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(quarantine_root)
        )
    _load(spark, lake_root, good, objects, list(APPS), archive_root, index, keys)
    return bad


def reindex_lake_slice(
    spark: SparkSession,
    lake_root: str,
    index: BulkFeed | DocumentStore | None,
    date_from: str = "2025-01-01",
    date_to: str = "2025-12-31",
    countries: Iterable[str] | None = None,
    applications: Iterable[str] | None = ("whatsapp",),
) -> DataFrame:
    """Copy a slice of the lake into the index; returns the documents.

    Only the slice's partitions are read; files that vanish mid-read are
    skipped. Documents carry stable ids, so a rerun overwrites.
    """
    rows = read_lake(spark, lake_root, date_from, date_to, countries, applications)
    rows = rows.where(F.col("date").isNotNull())
    docs = export_documents(rows, keep_source=True)
    if index is not None:
        index.write(docs)
    return docs.select("index", "doc_id", "doc")


def export_search_documents(rows: DataFrame, out_root: str) -> DataFrame:
    """Write the bulk-API body that puts every row's document into the index of its year; returns the documents."""
    docs = export_documents(rows)
    write_bulk_ndjson(docs, out_root)
    return docs


def compact_lake(
    spark: SparkSession,
    lake_root: str,
    target_bytes: int = 128 * 1024 * 1024,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """Rewrite lake partitions whose files are far from ``target_bytes``, in place.

    Only partitions with more files than their bytes need, or with a file of
    more than twice the target, are read and written; the dates bound how much
    one run takes on. Their rows are staged in the checkpoint folder, and the
    old files go when the new ones are committed. Layout and rows stay the
    same, so loads and readers carry on as before. Returns the lake.
    """
    sizes = partition_files(spark, lake_root, date_from, date_to)
    needed = F.ceil(F.col("bytes") / target_bytes)
    with staging(spark) as keep:
        misfit = keep(sizes.where((F.col("n_files") > needed) | (F.col("largest") > 2 * target_bytes)))
        size, n_rows = misfit.agg(F.sum("bytes"), F.sum("n_rows")).first()
        if n_rows:
            rows = keep(rows_in_partitions(read_lake(spark, lake_root, date_from, date_to), misfit))
            write_sized(rows, lake_root, lake_keys(spark, lake_root), max(1, int(target_bytes * n_rows / size)), mode="overwrite")
    return read_lake(spark, lake_root)


def write_network_summaries(rows: DataFrame, out_root: str) -> DataFrame:
    """Store the daily network summaries of ``rows``, partitioned by date; returns all stored ones.

    Only the dates in ``rows`` are replaced, so after a load the lake's rows of the touched dates are enough.
    """
    summaries = network_summaries(rows).hint("rebalance", "date")
    summaries.write.partitionBy("date").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(out_root)
    return rows.sparkSession.read.parquet(out_root)


def write_gold_daily(spark: SparkSession, rows: DataFrame, out_root: str) -> DataFrame:
    """Materialize daily measures per (date, country, application), partitioned by date.

    A rerun replaces the same date partitions only (dynamic overwrite).
    Returns the table as read back.
    """
    gold = gold_daily(rows)
    (
        gold.hint("rebalance", "date")
        .write.partitionBy("date")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(out_root)
    )
    back = spark.read.parquet(out_root)
    return back.select(
        "date", "country", "application", "n", "n_blocked", "n_accessible", "n_unknown",
        "blocking_rate", "accessibility_rate",
    )


__all__ = [
    "backfill_year",
    "bulk_ingest",
    "catch_up_missed_days",
    "compact_lake",
    "daily_refresh",
    "export_search_documents",
    "extract_file_manifests",
    "ingest_day",
    "quarantine_and_load",
    "reindex_lake_slice",
    "reload_objects",
    "sync_lake_with_archive",
    "sync_search_index",
    "write_gold_daily",
    "write_network_summaries",
]
