"""Day-by-day views: rolling rates, alerts, onsets, episodes, gaps, changepoints.

All of them start from ``daily_verdicts``, one row per (country, app, day).
That table is bounded by countries x apps x days whatever the data volume,
so the windows below sort at most a few thousand days per group even when one
country holds a large share of all rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.measures import is_accessible, is_blocked, rate

KEYS = ["country", "application"]


def daily_verdicts(df: DataFrame, keys=KEYS) -> DataFrame:
    """Blocked and accessible counts per group and day over dated rows.

    Columns: keys, date, day (days since 1970-01-01), n, n_blocked,
    n_accessible, n_verdicts.
    """
    dated = df.where(F.col("date").isNotNull())
    b, a = is_blocked(), is_accessible()
    agg = dated.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(b, 1).otherwise(0)).cast("bigint").alias("n_blocked"),
        F.sum(F.when(a, 1).otherwise(0)).cast("bigint").alias("n_accessible"),
    )
    return agg.withColumn("day", F.unix_date("date")).withColumn(
        "n_verdicts", F.col("n_blocked") + F.col("n_accessible")
    )


def _days(keys, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(lo, hi)


def rolling_blocking_rate(df: DataFrame, days: int = 7, keys=KEYS) -> DataFrame:
    """Blocking rate over the calendar days date-(days-1) .. date, per day with rows."""
    d = daily_verdicts(df, keys)
    w = _days(keys, -(days - 1), 0)
    out = d.select(
        *keys,
        "date",
        F.sum("n_blocked").over(w).alias(f"n_blocked_{days}d"),
        F.sum("n_accessible").over(w).alias(f"n_accessible_{days}d"),
    )
    return out.withColumn(
        f"blocking_rate_{days}d",
        rate(F.col(f"n_blocked_{days}d"), F.col(f"n_blocked_{days}d") + F.col(f"n_accessible_{days}d")),
    )


def accessibility_drop_alerts(
    df: DataFrame,
    baseline_days: int = 28,
    min_day_verdicts: int = 20,
    min_baseline_verdicts: int = 50,
    min_drop: float = 0.3,
    keys=KEYS,
) -> DataFrame:
    """Days whose accessibility falls ``min_drop`` or more below the baseline.

    The baseline is the accessibility rate over the ``baseline_days``
    calendar days before the day.
    """
    d = daily_verdicts(df, keys)
    w = _days(keys, -baseline_days, -1)
    with_base = d.select(
        *keys,
        "date",
        "n_accessible",
        "n_verdicts",
        F.sum("n_accessible").over(w).alias("_ba"),
        F.sum("n_verdicts").over(w).alias("_bv"),
    )
    out = with_base.where(
        (F.col("n_verdicts") >= min_day_verdicts) & (F.col("_bv") >= min_baseline_verdicts)
    ).select(
        *keys,
        "date",
        rate("n_accessible", "n_verdicts").alias("day_rate"),
        rate("_ba", "_bv").alias("baseline_rate"),
    )
    out = out.withColumn("drop", F.col("baseline_rate") - F.col("day_rate"))
    return out.where(F.col("drop") >= min_drop)


def first_blocking_onset(
    df: DataFrame, min_verdicts: int = 10, min_rate: float = 0.5, keys=KEYS
) -> DataFrame:
    """Earliest day per group that looks mostly blocked (one min aggregate)."""
    d = daily_verdicts(df, keys).withColumn("blocking_rate", rate("n_blocked", "n_verdicts"))
    hits = d.where((F.col("n_verdicts") >= min_verdicts) & (F.col("blocking_rate") >= min_rate))
    first = hits.groupBy(*keys).agg(
        F.min(F.struct("date", "blocking_rate", "n_verdicts")).alias("_f")
    )
    return first.select(
        *keys,
        F.col("_f.date").alias("onset_date"),
        F.col("_f.blocking_rate").alias("blocking_rate"),
        F.col("_f.n_verdicts").alias("n_verdicts"),
    )


def blocking_episodes(df: DataFrame, min_rate: float = 0.5, keys=KEYS) -> DataFrame:
    """Maximal runs of consecutive blocked-heavy days per group.

    Consecutive days share ``day - row_number``, so each run is one group of
    a plain aggregation (gaps and islands).
    """
    d = daily_verdicts(df, keys)
    heavy = d.where(
        (F.col("n_verdicts") >= 1) & (rate("n_blocked", "n_verdicts") >= min_rate)
    )
    island = F.col("day") - F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    runs = heavy.withColumn("_island", island).groupBy(*keys, "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum("n_blocked").cast("bigint").alias("n_blocked"),
    )
    return runs.select(
        *keys,
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        "n_blocked",
    )


def coverage_gaps(df: DataFrame, keys=KEYS) -> DataFrame:
    """Runs of days without rows between a group's first and last dated day."""
    days = df.where(F.col("date").isNotNull()).select(*keys, "date").distinct()
    prev = F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    with_prev = days.withColumn("_prev", prev)
    gaps = with_prev.where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        *keys,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("gap_days"),
    )


def blocking_changepoints(
    df: DataFrame,
    min_verdicts: int = 30,
    min_shift: float = 0.3,
    penalty: float = 15.0,
    keys=KEYS,
) -> DataFrame:
    """Days where a group's blocking rate moves to a new level.

    Each group's days are cut into periods of one rate each, so that the verdicts are as likely as possible
    when every further period costs ``penalty`` (in log likelihood). Of all ways to cut, dynamic programming finds the best.
    A period has at least ``min_verdicts`` verdicts. Returned is the first day of each period whose rate
    differs by at least ``min_shift`` from that of the period before, so a spell gives both its start and its
    end. ``direction`` is 'up' (more blocking) or 'down'; ``n_before`` and ``n_after`` count the periods' verdicts.

    A group's series has one row per day, so it fits a task however many measurements there are.
    """
    shown = "date date, rate_before double, rate_after double, shift double, direction string, n_before long, n_after long"
    fields = ", ".join(f"{key} string" for key in keys)

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        blocked, verdicts = (np.concatenate([[0], days[name].cumsum()]) for name in ("n_blocked", "n_verdicts"))
        cost, start = np.zeros(len(verdicts)), np.zeros(len(verdicts), int)
        for end in range(1, len(verdicts)):
            b, v = blocked[end] - blocked[:end], verdicts[end] - verdicts[:end]
            free = v - b
            unlikely = -(b * np.log(np.maximum(b, 1) / v) + free * np.log(np.maximum(free, 1) / v))
            total = np.where(v >= min_verdicts, cost[:end] + unlikely + penalty, np.inf)
            start[end] = total.argmin()
            cost[end] = total[start[end]]
        cuts = [len(verdicts) - 1]
        while cuts[-1] and np.isfinite(cost[-1]):
            cuts.append(start[cuts[-1]])
        cuts.reverse()
        rows = []
        for before, cut, after in zip(cuts, cuts[1:], cuts[2:]):
            n = verdicts[cut] - verdicts[before], verdicts[after] - verdicts[cut]
            rates = (blocked[cut] - blocked[before]) / n[0], (blocked[after] - blocked[cut]) / n[1]
            if abs(rates[1] - rates[0]) >= min_shift:
                group = [days[key].iloc[0] for key in keys]
                rows.append([*group, days["date"].iloc[cut], *rates, rates[1] - rates[0], "up" if rates[1] > rates[0] else "down", *n])
        return pd.DataFrame(rows, columns=[*keys, *(field.split()[0] for field in shown.split(", "))])

    daily = daily_verdicts(df, keys).where("n_verdicts > 0").select(*keys, "date", "n_blocked", "n_verdicts")
    return daily.groupBy(*keys).applyInPandas(periods, f"{fields}, {shown}")


def current_status(df: DataFrame, keys=KEYS) -> DataFrame:
    """Where each group stands now: its latest measured day and blocking rates.

    For every group: ``last_date`` (latest dated row), the blocking rate on
    that day, and over the 7 and 30 calendar days ending on it, with the
    verdict count behind each. Built from the daily table with one aggregate
    and one join, so it is cheap however long the history.
    """
    d = daily_verdicts(df, keys)
    last = d.groupBy(*keys).agg(F.max("day").alias("_last"))
    cond = None
    for k in keys:
        c = d[k].eqNullSafe(last[k])
        cond = c if cond is None else cond & c
    joined = d.join(last, cond).drop(*[last[k] for k in keys])
    age = F.col("_last") - F.col("day")

    def total(col, window):
        return F.sum(F.when(age < window, F.col(col)).otherwise(0)).cast("bigint")

    agg = joined.groupBy(*keys).agg(
        F.max("date").alias("last_date"),
        total("n_blocked", 1).alias("_b1"),
        total("n_verdicts", 1).alias("n_verdicts_day"),
        total("n_blocked", 7).alias("_b7"),
        total("n_verdicts", 7).alias("n_verdicts_7d"),
        total("n_blocked", 30).alias("_b30"),
        total("n_verdicts", 30).alias("n_verdicts_30d"),
    )
    return agg.select(
        *keys,
        "last_date",
        rate("_b1", "n_verdicts_day").alias("blocking_rate_day"),
        "n_verdicts_day",
        rate("_b7", "n_verdicts_7d").alias("blocking_rate_7d"),
        "n_verdicts_7d",
        rate("_b30", "n_verdicts_30d").alias("blocking_rate_30d"),
        "n_verdicts_30d",
    )
