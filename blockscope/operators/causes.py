"""What lies behind a change in accessibility: single networks, or a changed mix of countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.measures import is_accessible, is_blocked, rate
from blockscope.operators.timeline import KEYS, accessibility_drop_alerts

DIMENSIONS = ("autonomous_system_number", "resolver_network", "platform")


def accessibility_drop_causes(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS, baseline_days: int = 28) -> DataFrame:
    """Each alerted drop split by network, resolver and platform.

    ``excess_blocked`` is how many more measurements of a value were blocked that day than at its
    usual rate, that of the ``baseline_days`` before; a value without such days takes the alert's baseline.
    Rows are counted per value and day before they are shuffled, and only pairs of country and
    application with an alert go on.
    """
    alerts = accessibility_drop_alerts(df, baseline_days=baseline_days).select(*KEYS, "date", "baseline_rate")
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in dimensions)))
    verdicts = df.where(F.col("date").isNotNull() & (is_blocked() | is_accessible()))
    daily = (
        verdicts.select(*KEYS, "date", is_blocked().alias("blocked"), values.alias("of"))
        .groupBy(*KEYS, "date", "of.dimension", "of.value")
        .agg(F.count("*").alias("n_verdicts"), F.count_if("blocked").alias("n_blocked"))
    )
    alerted = alerts.select(*(F.col(key).alias(f"_{key}") for key in KEYS)).distinct()
    daily = daily.join(alerted, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in KEYS], "left_semi")
    before = Window.partitionBy(*KEYS, "dimension", "value").orderBy(F.unix_date("date")).rangeBetween(-baseline_days, -1)
    usual = daily.withColumn("usual_rate", rate(F.sum("n_blocked").over(before), F.sum("n_verdicts").over(before)))

    alert = alerts.select(*(F.col(name).alias(f"_{name}") for name in (*KEYS, "date")), "baseline_rate")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in (*KEYS, "date")]
    found = usual.join(alert, same).withColumn("usual_rate", F.coalesce("usual_rate", 1 - F.col("baseline_rate")))
    excess = F.col("n_blocked") - F.col("n_verdicts") * F.col("usual_rate")
    return found.select(*KEYS, "date", "dimension", "value", "n_verdicts", "n_blocked", "usual_rate", excess.alias("excess_blocked"))


def accessibility_shift_explained(df: DataFrame, cutoff: str = "2024-01-01") -> DataFrame:
    """Each application's change in accessibility after ``cutoff``, split over countries and two effects.

    ``rate_effect`` is what a country's own change of rate adds, ``mix_effect`` what its changed share of
    the measurements adds. Over an application's countries both sum to the change of its accessibility.
    Applications measured on one side of the cutoff only are left out.
    """
    before = F.col("date") < F.lit(cutoff).cast("date")
    counted = (
        df.where(F.col("date").isNotNull() & (is_blocked() | is_accessible()))
        .groupBy("application", "country")
        .agg(
            F.count_if(before).alias("n_before"),
            F.count_if(~before).alias("n_after"),
            F.count_if(before & is_accessible()).alias("ok_before"),
            F.count_if(~before & is_accessible()).alias("ok_after"),
        )
    )
    application = Window.partitionBy("application")
    total = {name: F.sum(name).over(application) for name in ("n_before", "n_after", "ok_before", "ok_after")}
    compared = counted.select(
        "*",
        rate("ok_before", "n_before").alias("rate_before"),
        rate("ok_after", "n_after").alias("rate_after"),
        rate(F.col("n_before"), total["n_before"]).alias("s0"),
        rate(F.col("n_after"), total["n_after"]).alias("s1"),
        ((rate(total["ok_before"], total["n_before"]) + rate(total["ok_after"], total["n_after"])) / 2).alias("middle"),
    ).where("s0 is not null and s1 is not null")
    r0, r1 = F.coalesce("rate_before", "rate_after"), F.coalesce("rate_after", "rate_before")
    return compared.select(
        "application",
        "country",
        "n_before",
        "n_after",
        "rate_before",
        "rate_after",
        ((F.col("s0") + F.col("s1")) / 2 * (r1 - r0)).alias("rate_effect"),
        ((F.col("s1") - F.col("s0")) * ((r0 + r1) / 2 - F.col("middle"))).alias("mix_effect"),
    )
