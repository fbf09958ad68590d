"""The archive's catalogue: listings, load logs and the lake's sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.functions.paths import absolute_path, archive_day, relative_path, test_dir
from blockscope.schema import ALL_TEST_DIRS, APPS
from blockscope.sources.archive import normalize_lines, record_count

OBJECT_SUFFIX = ".jsonl.gz"


def archive_volume_by_day(listing: DataFrame) -> DataFrame:
    """Objects, empty objects and bytes per (archive day, test directory)."""
    objs = listing.where(F.col("path").endswith(OBJECT_SUFFIX))
    return (
        objs.withColumn("day", archive_day("path"))
        .withColumn("test_dir", test_dir("path"))
        .groupBy("day", "test_dir")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.sum(F.when(F.col("size") == 0, 1).otherwise(0)).cast("bigint").alias("n_empty"),
            F.sum("size").cast("bigint").alias("total_bytes"),
        )
    )


def app_objects(listing: DataFrame, apps=tuple(APPS)) -> DataFrame:
    """Listed ``.jsonl.gz`` objects of the given test directories."""
    return listing.where(
        F.col("path").endswith(OBJECT_SUFFIX) & test_dir("path").isin(list(apps))
    )


def unloaded_files(listing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed app objects whose path no load has taken yet."""
    done = loaded.select("path")
    return app_objects(listing).join(done, "path", "left_anti").select("path", "size", "last_modified")


def orphan_lake_files(lake: DataFrame, listing: DataFrame, archive_root: str | None = None) -> DataFrame:
    """Lake source objects no longer listed, with their row counts."""
    per_source = lake.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    if archive_root is not None:
        listed = listing.select(F.col("path"))
        cond = absolute_path(per_source["source_file"], archive_root) == listed["path"]
        return per_source.join(listed, cond, "left_anti")
    listed = listing.select(relative_path("path").alias("source_file"))
    return per_source.join(listed, "source_file", "left_anti")


def file_load_audit(lines: DataFrame, lake: DataFrame, archive_root: str | None = None) -> DataFrame:
    """Per raw app object: records in the object against rows in the lake."""
    app_lines = lines.where(test_dir("path").isin(list(APPS)))
    records = app_lines.groupBy("path").agg(F.sum(record_count()).alias("n_records"))
    in_lake = lake.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lake"))
    joined = (
        records.withColumn("source_file", relative_path("path", archive_root))
        .join(in_lake, "source_file", "left")
    )
    n_records = F.col("n_records")
    n_lake = F.coalesce(F.col("n_lake"), F.lit(0)).cast("bigint")
    status = (
        F.when((n_lake == 0) & (n_records > 0), F.lit("not_loaded"))
        .when(n_lake == n_records, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select("path", "n_records", n_lake.alias("n_lake"), status.alias("status"))


def listing_gaps(lines: DataFrame, listing: DataFrame, test_dirs=tuple(ALL_TEST_DIRS)) -> DataFrame:
    """Objects with lines but no listing entry, and listed objects without lines."""
    with_lines = lines.select("path").distinct()
    listed = listing.select("path", "size")
    unlisted = with_lines.join(listed.select("path"), "path", "left_anti").select(
        "path", F.lit("unlisted").alias("kind"), F.lit(None).cast("bigint").alias("size")
    )
    no_content = (
        app_objects(listing, test_dirs)
        .join(with_lines, "path", "left_anti")
        .select("path", F.lit("no_content").alias("kind"), F.col("size").cast("bigint"))
    )
    return unlisted.unionByName(no_content)


def object_drift_report(lines: DataFrame, lake: DataFrame, archive_root: str | None = None) -> DataFrame:
    """Per loaded object: lake rows that a fresh normalization would not give.

    Compares, object by object, the multiset of rows the lake holds with the
    rows the object's current lines normalize to, so loads made by an older
    parser, or with other input, stand out. Rows are compared through the
    SHA-256 of their JSON, which keeps whole rows out of the shuffle. Only
    objects present on both sides are reported; ``n_stale`` counts lake rows
    without a fresh counterpart and ``n_fresh_only`` the reverse.
    """
    from blockscope.functions.documents import document

    def keyed(df: DataFrame, name: str) -> DataFrame:
        h = F.sha2(document(), 256)
        return df.select("source_file", h.alias("_h")).groupBy("source_file", "_h").agg(
            F.count(F.lit(1)).alias(name)
        )

    app_lines = lines.where(test_dir("path").isin(list(APPS)))
    fresh = keyed(normalize_lines(app_lines, archive_root), "_f")
    held = keyed(lake, "_l")
    both = held.join(fresh, ["source_file", "_h"], "full")
    f_ = F.coalesce(F.col("_f"), F.lit(0))
    l_ = F.coalesce(F.col("_l"), F.lit(0))
    per = both.groupBy("source_file").agg(
        F.sum(l_).cast("bigint").alias("n_lake"),
        F.sum(f_).cast("bigint").alias("n_fresh"),
        F.sum(F.greatest(l_ - f_, F.lit(0))).cast("bigint").alias("n_stale"),
        F.sum(F.greatest(f_ - l_, F.lit(0))).cast("bigint").alias("n_fresh_only"),
    )
    return per.where((F.col("n_lake") > 0) & (F.col("n_fresh") > 0))
