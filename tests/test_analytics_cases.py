"""Hand-written cases for verdicts, shifts, peaks, runs and sketches."""

import datetime
import math

from pyspark.sql import functions as F

from blockscope.functions.measures import failure_class
from blockscope.operators import methods, sketches, summary, timeline
from blockscope.schema import LAKE_SCHEMA


def d(s):
    return datetime.date.fromisoformat(s)


def rows(spark, spec):
    """spec: (date, country, app, status, failure, dns, tcp)."""
    data = [("p", dt, "AS1", c, "net", "res", a, s, f, dn, tc, "src") for dt, c, a, s, f, dn, tc in spec]
    return spark.createDataFrame(data, LAKE_SCHEMA)


def test_failure_classes(spark):
    texts = ["dns_nxdomain_error", "connection_reset", "ssl_unknown_authority", "generic_timeout_error",
             "connection_refused", "eof_error", "Connection_Reset", None]
    df = spark.createDataFrame([(t,) for t in texts], "failure string")
    got = [r[0] for r in df.select(failure_class("failure")).collect()]
    assert got == ["dns_blocking", "tcp_reset", "tls_interception", "throttling_or_ip_filter",
                   "throttling_or_ip_filter", "other", "other", None]


def test_verdicts_and_null_rates(spark):
    df = rows(spark, [
        (d("2024-01-01"), "IR", "a", "blocked", None, None, None),
        (d("2024-01-01"), "IR", "a", "ok", "x", None, None),        # failure wins
        (d("2024-01-01"), "IR", "a", "ok", None, None, None),
        (d("2024-01-01"), "IR", "a", None, None, "false", None),
        (d("2024-01-01"), "IR", "a", "OK", None, None, None),       # odd case: unknown
        (d("2024-01-01"), "TR", "b", None, None, None, None),       # only unknown
    ])
    got = {r["country"]: r for r in summary.blocking_summary(df, ["country"]).collect()}
    assert (got["IR"]["n"], got["IR"]["n_blocked"], got["IR"]["n_accessible"], got["IR"]["n_unknown"]) == (5, 2, 2, 1)
    assert got["IR"]["blocking_rate"] == 0.5
    assert got["TR"]["blocking_rate"] is None and got["TR"]["accessibility_rate"] is None


def test_accessibility_shift(spark):
    df = rows(spark, [
        (d("2023-06-01"), "IR", "lost", "ok", None, None, None),
        (d("2024-06-01"), "IR", "lost", "blocked", None, None, None),
        (d("2023-06-01"), "IR", "same", "ok", None, None, None),
        (d("2024-06-01"), "IR", "same", "ok", None, None, None),
        (None, "IR", "same", "blocked", None, None, None),
    ])
    got = {r["application"]: r for r in summary.accessibility_shift(df, "2024-01-01").collect()}
    assert got["lost"]["delta"] == -1.0
    assert got["same"]["delta"] == 0.0
    assert (got["same"]["n_before"], got["same"]["n_after"]) == (1, 1)


def test_method_peak_ties_go_to_the_earlier_year(spark):
    df = rows(spark, [
        (d("2021-03-01"), "IR", "a", None, None, "true", "false"),
        (d("2022-03-01"), "IR", "a", None, None, "true", None),
        (d("2023-03-01"), "IR", "a", None, None, "false", None),
    ])
    trend = methods.blocking_method_trend(df, "year")
    peak = {r["method"]: r for r in methods.blocking_method_peak(trend).collect()}
    assert peak["dns"]["peak_period"] == d("2021-01-01")
    assert (peak["dns"]["peak_n"], peak["dns"]["active_periods"], peak["dns"]["periods"]) == (1, 2, 3)
    tcp = {r["period"]: r for r in trend.where(F.col("method") == "tcp").collect()}
    assert tcp[d("2022-01-01")]["n_tested"] == 0 and tcp[d("2022-01-01")]["rate"] is None


def test_episodes_and_gaps(spark):
    spec = []
    for day, status in [("2024-01-01", "blocked"), ("2024-01-02", "blocked"), ("2024-01-03", "ok"),
                        ("2024-01-04", "blocked"), ("2024-01-07", "blocked"), ("2024-01-08", "blocked")]:
        spec.append((d(day), "IR", "a", status, None, None, None))
    df = rows(spark, spec)
    eps = sorted((r["start_date"], r["end_date"], r["days"], r["n_blocked"]) for r in timeline.blocking_episodes(df).collect())
    assert eps == [(d("2024-01-01"), d("2024-01-02"), 2, 2), (d("2024-01-04"), d("2024-01-04"), 1, 1),
                   (d("2024-01-07"), d("2024-01-08"), 2, 2)]
    gaps = [(r["gap_start"], r["gap_end"], r["gap_days"]) for r in timeline.coverage_gaps(df).collect()]
    assert gaps == [(d("2024-01-05"), d("2024-01-06"), 2)]


def test_rolling_rate_counts_calendar_days(spark):
    df = rows(spark, [(d("2024-01-01"), "IR", "a", "blocked", None, None, None),
                      (d("2024-01-07"), "IR", "a", "ok", None, None, None),
                      (d("2024-01-08"), "IR", "a", "ok", None, None, None)])
    got = {r["date"]: (r["n_blocked_7d"], r["n_accessible_7d"]) for r in timeline.rolling_blocking_rate(df).collect()}
    assert got == {d("2024-01-01"): (1, 0), d("2024-01-07"): (1, 1), d("2024-01-08"): (0, 2)}


def test_stratified_sample_draws_exact_quotas_reproducibly(spark):
    spec = [(d("2024-01-01"), "IR", "a", "ok", None, None, None)] * 250  # identical rows are real
    spec += [(d("2024-01-02"), "TR", "a", "blocked", None, None, None)] * 3
    spec += [(d("2024-01-0%d" % (1 + i % 9)), None, "b", "ok", None, None, None) for i in range(101)]
    df = rows(spark, spec)
    a = sketches.stratified_sample(df, seed=3).collect()
    b = sketches.stratified_sample(df, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per = {}
    for r in a:
        per[(r["country"], r["application"])] = per.get((r["country"], r["application"]), 0) + 1
    assert per == {("IR", "a"): 3, ("TR", "a"): 1, (None, "b"): 2}
    assert all(math.ceil(n / 100) == per[k] for k, n in [(("IR", "a"), 250), (("TR", "a"), 3), ((None, "b"), 101)])


def test_approx_top_failures_keeps_heavy_hitters(spark):
    spec = [(d("2024-01-01"), "IR", "a", None, "reset", None, None)] * 60
    spec += [(d("2024-01-01"), "IR", "a", None, "timeout", None, None)] * 30
    spec += [(d("2024-01-01"), "IR", "a", None, f"rare-{i}", None, None) for i in range(10)]
    got = [(r["failure"], r["est_count"]) for r in sketches.approx_top_failures(rows(spark, spec)).collect()]
    assert got[:2] == [("reset", 60), ("timeout", 30)]
    assert len(got) <= 10


def test_changepoint_found_once_at_a_step(spark):
    from blockscope.operators.timeline import blocking_changepoints

    start = datetime.date(2024, 1, 1)
    spec = []
    for i in range(60):
        day = start + datetime.timedelta(days=i)
        status = "ok" if i < 30 else "blocked"  # the app becomes blocked on day 30
        spec += [(day, "IR", "a", status, None, None, None)] * 5
        spec += [(day, "TR", "a", "ok", None, None, None)] * 5  # steady: no changepoint
    got = [(r["country"], r["date"], r["direction"]) for r in blocking_changepoints(rows(spark, spec)).collect()]
    assert got == [("IR", start + datetime.timedelta(days=30), "up")]
