"""Reports of apps that start and stop being blocked in a country, kept right while measurements arrive.

A date is *blocked* for a country and app if it has enough verdicts and enough of them are blocked. A *spell* is a
longest series of blocked dates with small gaps. The archive is followed day by day: the first date of a
spell is reported on the day that shows it, the last one when the spell has been over for longer than a gap. A
report that late measurements disprove is withdrawn on the day they arrive.

Each step keeps, per country and app, the counts of every date and the reports that stand. They are stored beside the
reports of the step, so a restart continues from the last complete step and a repeated step replaces itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockscope.functions.measures import is_accessible, is_blocked
from blockscope.functions.paths import archive_day
from blockscope.sources.archive import normalize_lines
from blockscope.sources.archive_source import stream_archive
from blockscope.sources.lake import lake_exists, stage

#: Verdicts that a date needs, the least blocked share, and the most days from one blocked date to the next of a spell.
LEAST_VERDICTS, LEAST_SHARE, LONGEST_GAP = 3, 0.5, 7

# Days are numbers since 1970-01-01. ``part`` is 'state' or 'report'; ``kind`` is 'count', 'start' or 'end'.
STEP = "country string, application string, part string, kind string, day long, n_verdicts long, n_blocked long, reported_on long, change string"


def daily_counts(lines: DataFrame, archive_root: str | None = None) -> DataFrame:
    """Verdicts per country, app, measured day and archive day of raw lines."""
    rows = normalize_lines(lines, archive_root, keep=["path"]).where("date is not null")
    blocked = is_blocked()
    verdicts = rows.where(blocked | is_accessible()).groupBy(
        "country", "application", F.unix_date("date").cast("long").alias("day"), F.unix_date(archive_day("path")).cast("long").alias("arrived")
    )
    return verdicts.agg(F.count("*").alias("n_verdicts"), F.count_if(blocked).alias("n_blocked"))


def follow(state: DataFrame, counts: DataFrame, first: int, last: int) -> DataFrame:
    """Takes the archive days from ``first`` to ``last`` in order; gives the new state and all reports (see ``STEP``)."""

    def days_of(group: pd.DataFrame) -> pd.DataFrame:
        country, application = group["country"].iloc[0], group["application"].iloc[0]
        known = group[group["kind"] == "count"]
        dates = {day: [verdicts, blocked] for day, verdicts, blocked in zip(known["day"], known["n_verdicts"], known["n_blocked"])}
        standing = {(kind, day) for kind, day in zip(group["kind"], group["day"]) if kind in ("start", "end")}
        news: dict[int, list] = {}
        for row in group[group["kind"] == "new"].itertuples():
            news.setdefault(row.reported_on, []).append((row.day, row.n_verdicts, row.n_blocked))
        out, due = [], first
        for today in range(first, last + 1):
            for day, verdicts, blocked in news.get(today, ()):
                total = dates.setdefault(day, [0, 0])
                total[0] += verdicts
                total[1] += blocked
            if today not in news and today != due:
                continue
            blocked = sorted(day for day, (n, b) in dates.items() if n >= LEAST_VERDICTS and b >= LEAST_SHARE * n)
            starts = [day for day, before in zip(blocked, [None, *blocked]) if before is None or day - before > LONGEST_GAP]
            ends = [day for day, after in zip(blocked, [*blocked[1:], None]) if after is None or after - day > LONGEST_GAP]
            due = min((day + LONGEST_GAP + 1 for day in ends if day + LONGEST_GAP >= today), default=None)
            true = {("start", day) for day in starts} | {("end", day) for day in ends if today - day > LONGEST_GAP}
            out += [("report", *event, 0, 0, today, "new") for event in sorted(true - standing)]
            out += [("report", *event, 0, 0, today, "withdrawn") for event in sorted(standing - true)]
            standing = true
        out += [("state", "count", day, *total, 0, None) for day, total in dates.items()]
        out += [("state", *event, 0, 0, 0, None) for event in standing]
        return pd.DataFrame([(country, application, *row) for row in out], columns=[field.split()[0] for field in STEP.split(", ")])

    new = counts.select("country", "application", F.lit("new").alias("kind"), "day", "n_verdicts", "n_blocked", F.col("arrived").alias("reported_on"))
    return state.select(*new.columns).unionByName(new).groupBy("country", "application").applyInPandas(days_of, STEP)


def blocking_alerts_stream(spark: SparkSession, archive: str, root: str, archive_root: str | None = None, **options: str) -> StreamingQuery:
    """Follows the archive's days that are not yet read and stores their reports under ``root``; see ``read_alerts``.

    ``root`` also holds the checkpoint, so that state and position stay together. ``options`` go to the archive's
    data source. A step's work is small: one row per country, app and date, however many measurements there are.
    """

    def step(batch: DataFrame, epoch: int) -> None:
        seen, day = Observation(), F.unix_date(archive_day("path"))
        counts = stage(daily_counts(batch.observe(seen, F.min(day).alias("first"), F.max(day).alias("last")), archive_root))
        if seen.get["last"] is None:
            return
        state, first = spark.createDataFrame([], STEP), seen.get["first"]
        if lake_exists(spark, f"{root}/steps"):
            earlier = spark.read.parquet(f"{root}/steps").where(F.col("epoch") < epoch)
            newest, followed = earlier.agg(F.max("epoch"), F.max("last")).first()
            if newest is not None:
                state, first = earlier.where((F.col("epoch") == newest) & (F.col("part") == "state")), followed + 1
        steps = follow(state, counts, first, seen.get["last"]).withColumn("last", F.lit(seen.get["last"]))
        steps.write.partitionBy("part").mode("overwrite").parquet(f"{root}/steps/epoch={epoch}")

    lines = stream_archive(spark, archive, **options)
    query = lines.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All reports so far: country, application, event ('start' or 'end'), date, reported_on and change ('new' or 'withdrawn')."""
    reports = spark.read.parquet(f"{root}/steps").where("part = 'report'")
    date, reported_on = (F.date_from_unix_date(F.col(name).cast("int")).alias(alias) for name, alias in (("day", "date"), ("reported_on", "reported_on")))
    return reports.select("country", "application", F.col("kind").alias("event"), date, reported_on, "change")
