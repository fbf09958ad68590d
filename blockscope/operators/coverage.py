"""Who measured what: volumes, networks, platforms and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.measures import is_accessible, is_blocked, measure_aggs, rate


def measurement_volume_daily(df: DataFrame) -> DataFrame:
    """Rows, reporting countries and networks per (date, application)."""
    return df.groupBy("date", "application").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("country").alias("n_countries"),
        F.countDistinct("autonomous_system_number").alias("n_networks"),
    )


def network_coverage_monthly(df: DataFrame) -> DataFrame:
    """Distinct networks and operators per (month, country) over dated rows."""
    dated = df.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    return dated.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("autonomous_system_number").alias("n_asns"),
        F.countDistinct("telecommunication_company").alias("n_operators"),
    )


def platform_mix_by_country(df: DataFrame) -> DataFrame:
    """Share of rows from each probe platform within each country."""
    counts = df.groupBy("country", "platform").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("country"))
    return counts.withColumn("share", rate(F.col("n"), total))


def network_name_variants(df: DataFrame) -> DataFrame:
    """Autonomous systems reported under two or more operator names.

    Distinct (number, name) pairs are formed first, so the per-number name
    list only ever holds distinct names.
    """
    named = df.where(
        F.col("autonomous_system_number").isNotNull()
        & F.col("telecommunication_company").isNotNull()
    )
    pairs = named.groupBy("autonomous_system_number", "telecommunication_company").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_asn = pairs.groupBy("autonomous_system_number").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.array_sort(F.collect_list("telecommunication_company")).alias("names"),
        F.sum("_n").cast("bigint").alias("n"),
    )
    return per_asn.where(F.col("n_names") >= 2)


def lake_partition_inventory(df: DataFrame) -> DataFrame:
    """Rows and distinct source objects per lake partition."""
    return df.groupBy("date", "country", "application").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("source_file").alias("n_sources"),
    )


def network_blocking_reach(df: DataFrame, min_verdicts: int = 10) -> DataFrame:
    """How many of a country's measured networks block each app, per year.

    A network is measured with ``min_verdicts`` blocked or accessible rows in
    the year and blocks when at least half of them are blocked. Every network
    weighs the same, however many rows it has.
    """
    known = df.where("date is not null and autonomous_system_number is not null").withColumn("year", F.year("date"))
    place = ["year", "country", "application"]
    networks = known.groupBy(*place, "autonomous_system_number").agg(*measure_aggs())
    verdicts = F.col("n_blocked") + F.col("n_accessible")
    return (
        networks.where(verdicts >= min_verdicts)
        .groupBy(*place)
        .agg(F.count("*").alias("n_networks"), F.count_if(2 * F.col("n_blocked") >= verdicts).alias("n_blocking"))
        .withColumn("reach", F.col("n_blocking") / F.col("n_networks"))
    )


def top_blocking_networks(df: DataFrame, top: int = 10, min_verdicts: int = 30) -> DataFrame:
    """The ``top`` networks by blocking rate in each country, all apps pooled.

    Ranking runs on one aggregated row per (country, network), filtered by
    ``min_verdicts``; ties go to more blocked rows, then the lower number.
    """
    rows = df.where(F.col("autonomous_system_number").isNotNull())
    b, a = is_blocked(), is_accessible()
    agg = rows.groupBy("country", "autonomous_system_number").agg(
        F.sum(F.when(b, 1).otherwise(0)).cast("bigint").alias("n_blocked"),
        F.sum(F.when(a, 1).otherwise(0)).cast("bigint").alias("n_accessible"),
    )
    agg = agg.where(F.col("n_blocked") + F.col("n_accessible") >= min_verdicts).withColumn(
        "blocking_rate", rate("n_blocked", F.col("n_blocked") + F.col("n_accessible"))
    )
    order = Window.partitionBy("country").orderBy(
        F.col("blocking_rate").desc(), F.col("n_blocked").desc(), F.col("autonomous_system_number").asc()
    )
    ranked = agg.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "country", "autonomous_system_number", "rank", "blocking_rate", "n_blocked", "n_accessible"
    )
