"""Stored summaries and the word store against plain Python over the same rows."""

import collections
import datetime
import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from blockscope.operators.sketches import active_networks_to_date
from blockscope.operators.timeline import blocking_changepoints
from blockscope.plans import loads
from blockscope.schema import LAKE_SCHEMA
from blockscope.sources import tables
from blockscope.sources.word_store import search_any_field, write_word_store
from helpers import bag


def check_networks(rows, found):
    """Counts are exact, estimates within 5% or 1."""
    days, seen = collections.Counter(), collections.defaultdict(set)
    for row in rows:
        if row.date:
            days[row.date, row.application] += 1
            seen[row.date, row.application] |= {row.autonomous_system_number} - {None}
    assert {(row.date, row.application): row.n for row in found} == days
    for row in found:
        for estimate, first in ((row.networks_month, row.date.replace(day=1)), (row.networks_year, row.date.replace(month=1, day=1))):
            exact = len(set().union(*(networks for (date, app), networks in seen.items() if app == row.application and first <= date <= row.date)))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_network_counts_come_from_daily_summaries(spark, sf001, tmp_dir):
    lake = tables.lake(spark, sf001).where("date >= '2024-06-01'")
    check_networks(lake.collect(), active_networks_to_date(loads.write_network_summaries(lake, tmp_dir)).collect())


def test_late_rows_renew_their_own_dates(spark, tmp_dir):
    # Made-up rows; 3,000 networks in January.
    draw = random.Random(1)
    rows = [("android", datetime.date(2024, 1, draw.randint(1, 20)), f"AS{draw.randint(1, 3000)}", draw.choice(["IR", "TR"]), *[None] * 7, "f") for _ in range(9000)]
    late = [("android", datetime.date(2024, 1, 5), f"AS{k}", "IR", *[None] * 7, "late") for k in range(5000, 5400)]
    loads.write_network_summaries(spark.createDataFrame(rows, LAKE_SCHEMA), tmp_dir)
    day = spark.createDataFrame([row for row in rows if row[1] == late[0][1]] + late, LAKE_SCHEMA)
    stored = loads.write_network_summaries(day, tmp_dir)
    check_networks(spark.createDataFrame(rows + late, LAKE_SCHEMA).collect(), active_networks_to_date(stored).collect())


def words_of(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in (text or "").lower())
    return set(kept.split())


def matching(rows, text):
    wanted = words_of(text)
    return [row for row in rows if wanted and wanted <= set().union(*(words_of(field) for k, field in enumerate(row[:11]) if k != 1))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_words_are_found_in_any_field(spark, data_root, tmp_dir, scale):
    lake = tables.lake(spark, os.path.join(data_root, scale))
    rows = [tuple(row) for row in lake.collect()]
    write_word_store(lake, tmp_dir)
    texts = ("Timeout ANYCAST timeout", "télécom", "ios AS236065", "generic_timeout-error", " _ ", "nowhere ios")
    for text in texts if scale != "odd" else ("anycast timeout", "true"):
        assert bag(search_any_field(spark, tmp_dir, text).collect()) == bag(matching(rows, text)), text


def rows_read(frame):
    """Rows that the scans of an executed query gave."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if "Adaptive" in plan.getClass().getName() else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_a_rare_word_reads_little_and_later_rows_are_found(spark, tmp_dir):
    # Made-up rows of one month: 200,000 common ones and a few from a rare resolver.
    common = spark.range(200_000).select(
        F.concat(F.lit("resolver "), F.col("id") % 2000).alias("resolver_network"), F.sha2(F.col("id").cast("string"), 256).alias("failure"), F.lit("IR").alias("country")
    )
    rare = spark.range(3).select(F.lit("Quad Niner").alias("resolver_network"), F.lit("timeout").alias("failure"), F.lit("TR").alias("country"))
    rows = common.unionByName(rare).withColumn("date", F.lit("2024-01-05").cast("date"))
    missing = [F.lit(None).cast("string").alias(field.name) for field in LAKE_SCHEMA if field.name not in rows.columns]
    rows = rows.select("*", *missing)
    write_word_store(rows, tmp_dir, row_group=256 * 1024)
    found = search_any_field(spark, tmp_dir, "niner")
    assert found.count() == 3
    assert rows_read(found) < 40_000
    write_word_store(rows.where("country = 'TR'").withColumn("date", F.lit("2024-02-05").cast("date")), tmp_dir)
    assert search_any_field(spark, tmp_dir, "niner quad").count() == 6


def test_a_spell_of_two_weeks_has_a_start_and_an_end(spark):
    # Made-up days: blocked from the 31st to the 44th, with one odd verdict a week.
    first = datetime.date(2024, 1, 1)
    rows = []
    for day in range(90):
        status = "blocked" if 30 <= day < 44 else "ok"
        rows += [(None, first + datetime.timedelta(day), None, "IR", None, None, "signal", status, None, None, None, None)] * 5
        rows += [(None, first + datetime.timedelta(day), None, "IR", None, None, "signal", "blocked", None, None, None, None)] * (day % 7 == 0)
        rows += [(None, first + datetime.timedelta(day), None, None, None, None, "signal", "ok", None, None, None, None)]
    found = sorted((row.date, row.direction, row.country) for row in blocking_changepoints(spark.createDataFrame(rows, LAKE_SCHEMA)).collect())
    assert found == [(first + datetime.timedelta(30), "up", "IR"), (first + datetime.timedelta(44), "down", "IR")]
