"""The archive as a data source and the alerts that follow it. All measurements here are made up."""

import collections
import datetime
import gzip
import json
import os
import random

from pyspark.sql import functions as F

from blockscope.sources.archive_source import MeasurementArchive
from blockscope.streaming.alerts import blocking_alerts_stream, read_alerts

FIRST = datetime.date(2024, 1, 1)


def put(root, day, country, rows):
    """One object of an archive day; ``rows`` are measured days and statuses."""
    folder = f"{root}/raw/{FIRST + datetime.timedelta(day):%Y%m%d}/10/{country or 'ZZ'}/signal"
    os.makedirs(folder, exist_ok=True)
    lines = [
        json.dumps({
            "measurement_start_time": f"{FIRST + datetime.timedelta(measured)} 10:00:00", "probe_cc": country, "test_name": "signal",
            "test_keys": {"signal_backend_status": status},
        })
        for measured, status in rows
    ]
    with open(f"{folder}/a.jsonl.gz", "wb") as file:
        file.write(gzip.compress("\n".join(lines).encode()))


def expected(archive, last):
    """Reports found by looking at all measurements again on every day."""
    reports, standing = [], set()
    for today in range(last + 1):
        counts = collections.defaultdict(list)
        for (day, country), rows in archive.items():
            for measured, status in rows if day <= today else ():
                if status != "unknown":
                    counts[country, measured].append(status == "blocked")
        true = set()
        for country in {country for country, _ in counts}:
            blocked = sorted(day for (own, day), found in counts.items() if own == country and len(found) >= 3 and 2 * sum(found) >= len(found))
            for day in blocked:
                if not any(0 < day - other <= 7 for other in blocked):
                    true.add((country, "start", day))
                if not any(0 < other - day <= 7 for other in blocked) and today - day > 7:
                    true.add((country, "end", day))
        reports += [(*event, today, "new") for event in true - standing] + [(*event, today, "withdrawn") for event in standing - true]
        standing = true
    return collections.Counter(reports)


def test_alerts_follow_late_measurements_across_restarts(spark, tmp_dir):
    draw = random.Random(6)
    archive = {}
    for day in [*range(0, 40), *range(43, 60), 85]:
        for country in ("IR", "TR", None):
            if draw.random() < 0.8:
                bad = 0.9 if 10 <= day < 22 or 30 <= day < 33 else 0.15
                archive[day, country] = [
                    (max(0, day - draw.choice([0, 0, 0, 1, 4, 12])), draw.choices(["blocked", "ok", "unknown"], [bad, 1 - bad, 0.1])[0]) for _ in range(draw.randint(1, 9))
                ]
    archive[85, "DE"] = [(85, "ok")]
    followed = -1
    for until in (0, 13, 31, 85):
        for (day, country), rows in archive.items():
            if followed < day <= until:
                put(tmp_dir + "/archive", day, country, rows)
        blocking_alerts_stream(spark, tmp_dir + "/archive", tmp_dir + "/alerts")
        blocking_alerts_stream(spark, tmp_dir + "/archive", tmp_dir + "/alerts")  # a restart with nothing new
        followed = until
    found = collections.Counter(
        (row.country, row.event, (row.date - FIRST).days, (row.reported_on - FIRST).days, row.change) for row in read_alerts(spark, tmp_dir + "/alerts").collect()
    )
    assert found == expected(archive, 85)
    assert {change for *_, change in found} == {"new", "withdrawn"}


def test_archive_days_as_a_table(spark, tmp_dir):
    for day in range(3):
        put(tmp_dir, day, "IR", [(day, "ok"), (day, "blocked")])
    spark.dataSource.register(MeasurementArchive)
    reader = spark.read.format("measurement_archive").option("root", tmp_dir)
    assert reader.load().count() == 6
    chosen = reader.option("from", "20240102").option("to", "20240102").load()
    assert [(row.path[len(tmp_dir) :], row.line_no) for row in chosen.orderBy("line_no").collect()] == [("/raw/20240102/10/IR/signal/a.jsonl.gz", k) for k in (0, 1)]
    assert reader.option("tests", "telegram").load().where(F.col("line").isNotNull()).count() == 0
