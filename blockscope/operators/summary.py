"""Blocking and accessibility measures by any grouping, period or cutoff.

Every function aggregates with partial (map-side) aggregation, so a country
holding a large share of rows costs one pre-aggregated row per task before
the shuffle, never a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.functions.measures import (
    VERDICT_MEASURES,
    is_accessible,
    is_blocked,
    measure_aggs,
    rate,
    with_rates,
)
from blockscope.schema import APPLICATION_NAMES

GRAINS = {"day": None, "month": "month", "year": "year"}


def blocking_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Verdict counts and rates per group of ``by`` (NULL is its own group).

    Columns: ``by``, n, n_blocked, n_accessible, n_unknown, blocking_rate,
    accessibility_rate.
    """
    agg = df.groupBy(*by).agg(*measure_aggs())
    return with_rates(agg).select(*by, *VERDICT_MEASURES)


def period(date_col: str, grain: str):
    """The first day of the ``grain`` (day, month or year) holding the date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    unit = GRAINS[grain]
    return F.col(date_col) if unit is None else F.trunc(F.col(date_col), unit)


def accessibility_trend(
    df: DataFrame, grain: str = "day", by: Sequence[str] = ("application",)
) -> DataFrame:
    """Measures per period and group over dated rows; empty periods are absent."""
    dated = df.where(F.col("date").isNotNull()).withColumn("period", period("date", grain))
    return blocking_summary(dated, ["period", *by])


def gold_daily(df: DataFrame) -> DataFrame:
    """Daily measures per (date, country, application): the serving table."""
    dated = df.where(F.col("date").isNotNull())
    return blocking_summary(dated, ["date", "country", "application"])


def accessibility_shift(
    df: DataFrame, cutoff: str = "2024-01-01", by: Sequence[str] = ("application",)
) -> DataFrame:
    """Accessibility before ``date < cutoff`` against after, in one pass.

    delta = rate_after - rate_before.
    """
    dated = df.where(F.col("date").isNotNull())
    before = F.col("date") < F.lit(cutoff).cast("date")
    b, a = is_blocked(), is_accessible()

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = dated.groupBy(*by).agg(
        cnt(before).alias("n_before"),
        cnt(~before).alias("n_after"),
        cnt(before & a).alias("_a0"),
        cnt(before & (a | b)).alias("_v0"),
        cnt(~before & a).alias("_a1"),
        cnt(~before & (a | b)).alias("_v1"),
    )
    return agg.select(
        *by,
        "n_before",
        "n_after",
        rate("_a0", "_v0").alias("rate_before"),
        rate("_a1", "_v1").alias("rate_after"),
    ).withColumn("delta", F.col("rate_after") - F.col("rate_before"))


def blocking_heatmap_by_app(
    df: DataFrame, apps: Sequence[str] = tuple(APPLICATION_NAMES)
) -> DataFrame:
    """Country x app matrix of blocking rates (conditional aggregation, one pass)."""
    rows = df.where(F.col("application").isin(list(apps)))
    b, a = is_blocked(), is_accessible()
    aggs = []
    for app in apps:
        hit = F.col("application") == app
        aggs.append(F.sum(F.when(hit & b, 1).otherwise(0)).alias(f"_b_{app}"))
        aggs.append(F.sum(F.when(hit & (a | b), 1).otherwise(0)).alias(f"_v_{app}"))
    agg = rows.groupBy("country").agg(*aggs)
    return agg.select("country", *[rate(f"_b_{app}", f"_v_{app}").alias(app) for app in apps])


def blocking_heatmap_by_year(
    df: DataFrame, years: Sequence[int] = tuple(range(2019, 2026))
) -> DataFrame:
    """Country x year matrix of blocking rates, all apps pooled."""
    rows = df.where(F.col("date").isNotNull()).withColumn("_year", F.year("date"))
    b, a = is_blocked(), is_accessible()
    aggs = []
    for y in years:
        hit = F.col("_year") == y
        aggs.append(F.sum(F.when(hit & b, 1).otherwise(0)).alias(f"_b_{y}"))
        aggs.append(F.sum(F.when(hit & (a | b), 1).otherwise(0)).alias(f"_v_{y}"))
    agg = rows.groupBy("country").agg(*aggs)
    return agg.select("country", *[rate(f"_b_{y}", f"_v_{y}").alias(f"y{y}") for y in years])


#: Dimensions of the cube and the columns that each stands for.
CUBE_DIMENSIONS = {
    "year": ["year"],
    "country": ["country"],
    "application": ["application"],
    "network": ["autonomous_system_number", "telecommunication_company"],
    "platform": ["platform"],
}


def blocking_cube(df: DataFrame) -> DataFrame:
    """Blocking measures for every subset of year, country, application, network and platform.

    ``grouped_by`` names a row's subset; columns outside it are NULL. The rows are read once and counted by
    all dimensions together; the subsets add up those counts.
    """
    columns = [column for own in CUBE_DIMENSIONS.values() for column in own]
    counts = ["n", "n_blocked", "n_accessible", "n_unknown"]
    finest = df.withColumn("year", F.year("date")).groupBy(*columns).agg(*measure_aggs())
    names = list(CUBE_DIMENSIONS)
    subsets = [chosen for size in range(len(names) + 1) for chosen in combinations(names, size)]
    sets = [[F.col(column) for name in chosen for column in CUBE_DIMENSIONS[name]] for chosen in subsets]
    inside = [F.when(F.grouping(own[0]) == 0, name) for name, own in CUBE_DIMENSIONS.items()]
    sums = [F.sum(count).alias(count) for count in counts]
    cube = finest.groupingSets(sets, *columns).agg(*sums, F.concat_ws(",", *inside).alias("grouped_by"))
    return with_rates(cube).select("grouped_by", *columns, *VERDICT_MEASURES)
