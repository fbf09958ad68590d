"""DNS against TCP blocking: per-flag test and block counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockscope.functions.measures import FLAG_TRUE, rate
from blockscope.operators.summary import period

# Method name and the flag column that records it. For telegram the DNS
# column holds the HTTP flag, as the lake stores it.
METHODS = [("dns", "dns_blocking"), ("tcp", "tcp_blocking")]


def _by_method(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("method"), F.col(c).alias("flag")) for m, c in METHODS])
    return df.select(*keys, F.explode(pairs).alias("_m")).select(*keys, "_m.method", "_m.flag")


def method_rates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """n_tested, n_blocked and rate for both methods per group of ``by``.

    A row tests a method when its flag is not NULL, so an app without that
    flag does not dilute the rate.
    """
    long = _by_method(df, by)
    agg = long.groupBy(*by, "method").agg(
        F.count("flag").alias("n_tested"),
        F.sum(F.when(F.col("flag") == FLAG_TRUE, 1).otherwise(0)).cast("bigint").alias("n_blocked"),
    )
    return agg.withColumn("rate", rate("n_blocked", "n_tested"))


def blocking_method_trend(
    df: DataFrame, grain: str = "year", by: Sequence[str] = ("application",)
) -> DataFrame:
    """Method counts per (period, by, method) over dated rows."""
    dated = df.where(F.col("date").isNotNull()).withColumn("period", period("date", grain))
    return method_rates(dated, ["period", *by]).select(
        "period", *by, "method", "n_tested", "n_blocked", "rate"
    )


def blocking_method_peak(trend: DataFrame, by: Sequence[str] = ("application",)) -> DataFrame:
    """When each method peaked per group and how persistent it was.

    The peak is the largest n_blocked, ties going to the earliest period,
    found with one aggregate over (−n_blocked, period) instead of a sort.
    """
    best = F.min(F.struct((-F.col("n_blocked")).alias("neg"), F.col("period").alias("p")))
    agg = trend.groupBy(*by, "method").agg(
        best.alias("_best"),
        F.sum(F.when(F.col("n_blocked") > 0, 1).otherwise(0)).cast("bigint").alias("active_periods"),
        F.count(F.lit(1)).alias("periods"),
    )
    return agg.select(
        *by,
        "method",
        F.col("_best.p").alias("peak_period"),
        (-F.col("_best.neg")).cast("bigint").alias("peak_n"),
        "active_periods",
        "periods",
    )
