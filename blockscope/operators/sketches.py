"""Approximate and sampled views for cheap dashboards at scale."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.schema import LAKE_COLUMNS


def approx_distinct_networks(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct networks per (country, app); exact n."""
    return df.groupBy("country", "application").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("autonomous_system_number", rsd).alias("n_networks_est"),
    )


def approx_top_failures(df: DataFrame, top: int = 10, tracked: int = 10_000) -> DataFrame:
    """Most frequent failure texts per application, by a frequent-items sketch.

    The sketch tracks at most ``tracked`` texts per application, so neither many rare texts nor a
    hot one cost more; counts are exact while an application has fewer texts than that.
    """
    sketched = df.where(F.col("failure").isNotNull()).groupBy("application").agg(
        F.expr(f"approx_top_k(failure, {int(top)}, {int(tracked)})").alias("_top")
    )
    return sketched.select("application", F.explode("_top").alias("_item")).select(
        "application", F.col("_item.item").alias("failure"), F.col("_item.count").alias("est_count")
    )


def stratified_sample(
    df: DataFrame,
    strata=("country", "application"),
    fraction: str | float = "0.01",
    seed: int = 42,
    bins: int = 4096,
) -> DataFrame:
    """Exactly ceil(fraction * n) rows from every stratum of n rows.

    Each row gets a pseudo-random key from a seeded hash of its values and
    its ordinal among identical rows, so the draw is the same for the same
    seed and input and never repeats a row. The key's top bits pick one of
    ``bins`` bins. A histogram per (stratum, bin) finds the bin where the
    stratum's quota ends: rows of earlier bins are taken whole and only that
    boundary bin is ordered, so no task ever sorts a whole stratum, even one
    holding a third of the data.
    """
    frac = Decimal(str(fraction))
    cols = list(LAKE_COLUMNS)
    strata = list(strata)
    # Identical rows are numbered through an aggregation, so a hot group of
    # copies is counted map-side rather than sorted.
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    )
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    key = F.abs(h % F.lit(1 << 62))
    keyed = rows.withColumn("_key", key).withColumn(
        "_bin", (F.col("_key") / F.lit((1 << 62) // bins)).cast("int")
    )
    hist = keyed.groupBy(*strata, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w_total = Window.partitionBy(*strata)
    w_cum = w_total.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quota = F.ceil(F.sum("_c").over(w_total).cast("decimal(38,0)") * F.lit(frac)).cast("bigint")
    cum = hist.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_quota", quota)
    # The bin where the quota is reached, and how many of its rows to take.
    boundary = (
        cum.where((F.col("_cum") >= F.col("_quota")) & (F.col("_cum") - F.col("_c") < F.col("_quota")))
        .select(*strata, F.col("_bin").alias("_edge"), (F.col("_quota") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    )
    cond = None
    for s in strata:
        c = keyed[s].eqNullSafe(boundary[s])
        cond = c if cond is None else cond & c
    joined = keyed.join(boundary, cond, "inner").drop(*[boundary[s] for s in strata])
    whole = joined.where(F.col("_bin") < F.col("_edge"))
    edge = joined.where(F.col("_bin") == F.col("_edge"))
    order = Window.partitionBy(*strata, "_bin").orderBy("_key", *cols, "_copy")
    part = edge.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= F.col("_need")).drop("_r")
    return whole.unionByName(part).select(*cols)


#: Size of the stored network sketches: their standard error is 1.04 / 2 ** (SKETCH_SIZE / 2), below 1%.
SKETCH_SIZE = 14


def network_summaries(df: DataFrame) -> DataFrame:
    """One summary per (date, country, application) of the dated rows: n and a sketch of its networks.

    Sketches can be added up: the networks of a month are those of the union of its daily sketches.
    """
    sketch = F.hll_sketch_agg("autonomous_system_number", SKETCH_SIZE).alias("networks")
    return df.where("date is not null").groupBy("date", "country", "application").agg(F.count("*").alias("n"), sketch)


def active_networks_to_date(summaries: DataFrame) -> DataFrame:
    """Per date and app: rows of the day, and estimated networks since the start of its month and of its year.

    Reads stored ``network_summaries`` only. Each daily sketch joins the running ones of its month and year once.
    """
    daily = summaries.groupBy("date", "application").agg(F.sum("n").alias("n"), F.hll_union_agg("networks").alias("networks"))

    def since(start: str):
        days = Window.partitionBy("application", F.trunc("date", start)).orderBy("date")
        return F.hll_sketch_estimate(F.hll_union_agg("networks").over(days.rowsBetween(Window.unboundedPreceding, 0)))

    return daily.select("date", "application", "n", since("month").alias("networks_month"), since("year").alias("networks_year"))
