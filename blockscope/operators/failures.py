"""Failure texts mapped to the censorship indicators they suggest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.measures import failure_class, rate


def classify_failures(df: DataFrame) -> DataFrame:
    """Add ``failure_class`` to every row, keeping all columns and copies."""
    return df.withColumn("failure_class", failure_class("failure"))


def failure_breakdown(df: DataFrame, by: Sequence[str] = ("country", "application")) -> DataFrame:
    """Count and share of each indicator among failed rows per group.

    Shares of a group sum to 1. The share's denominator is a window over the
    already aggregated rows (a handful per group), never over raw rows.
    """
    failed = df.where(F.col("failure").isNotNull()).withColumn(
        "failure_class", failure_class("failure")
    )
    counts = failed.groupBy(*by, "failure_class").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("share", rate(F.col("n"), total)).select(
        *by, "failure_class", "n", "share"
    )


def failure_breakdown_yearly(df: DataFrame) -> DataFrame:
    """Indicator shares per (year, application) over dated failed rows."""
    dated = df.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    return failure_breakdown(dated, ["year", "application"])


def failure_mix_shift(df: DataFrame, cutoff: str = "2024-01-01") -> DataFrame:
    """Share of each indicator per app before and after ``cutoff``.

    A class absent on a side with failed rows has share 0; a side without
    failed rows has share NULL.
    """
    failed = (
        df.where(F.col("failure").isNotNull() & F.col("date").isNotNull())
        .withColumn("failure_class", failure_class("failure"))
        .withColumn("_before", F.col("date") < F.lit(cutoff).cast("date"))
    )
    counts = failed.groupBy("application", "failure_class").agg(
        F.sum(F.when(F.col("_before"), 1).otherwise(0)).alias("_n0"),
        F.sum(F.when(~F.col("_before"), 1).otherwise(0)).alias("_n1"),
    )
    w = Window.partitionBy("application")
    out = counts.select(
        "application",
        "failure_class",
        rate(F.col("_n0"), F.sum("_n0").over(w)).alias("share_before"),
        rate(F.col("_n1"), F.sum("_n1").over(w)).alias("share_after"),
    )
    return out.withColumn("delta", F.col("share_after") - F.col("share_before"))
