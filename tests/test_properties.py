"""Property tests: salvage on every cut of a record, verdict counts sum to n."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from blockscope.functions.salvage import salvage_record
from blockscope.operators.summary import blocking_summary
from blockscope.schema import LAKE_SCHEMA

leaf = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=8))
record = st.dictionaries(
    st.text(min_size=1, max_size=6),
    st.one_of(leaf, st.dictionaries(st.text(min_size=1, max_size=4), leaf, max_size=3)),
    max_size=5,
)


@settings(max_examples=200, deadline=None)
@given(record, st.integers(min_value=0, max_value=200))
def test_salvage_keeps_only_completely_read_values(rec, cut):
    text = json.dumps(rec)
    cut = min(cut, len(text))
    out = salvage_record(text[:cut])
    value = json.loads(out)
    if cut == len(text):
        assert value == rec
        return
    if value is None:
        return
    # Every kept top-level value is complete, or a container's complete prefix.
    for k, v in value.items():
        assert k in rec
        if isinstance(v, dict):
            assert all(rec[k][kk] == vv for kk, vv in v.items())
        else:
            assert rec[k] == v


statuses = st.sampled_from([None, "ok", "blocked", "OK", " ok"])
flags = st.sampled_from([None, "true", "false", "1"])
failures = st.sampled_from([None, "connection_reset", "generic_timeout_error"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(statuses, failures, flags, flags, st.sampled_from(["IR", "TR", None])), max_size=30))
def test_verdict_counts_sum_to_n(spark, rows):
    data = [("p", None, "AS1", c, "n", "r", "a", s, f, dn, tc, "src") for s, f, dn, tc, c in rows]
    df = spark.createDataFrame(data, LAKE_SCHEMA)
    out = blocking_summary(df, ["country"]).collect()
    assert sum(r["n"] for r in out) == len(rows)
    for r in out:
        assert r["n_blocked"] + r["n_accessible"] + r["n_unknown"] == r["n"]
        if r["blocking_rate"] is not None:
            assert abs(r["blocking_rate"] + r["accessibility_rate"] - 1) < 1e-12


def _python_date(t):
    import datetime
    import re

    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return datetime.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99)
times = st.builds(
    lambda y, mo, d, h, mi, s, sep, tail: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{tail}",
    st.integers(min_value=1900, max_value=2100), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from([" ", " ", " ", "T", "  "]), st.sampled_from(["", "", "", ".123", "Z", " "]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(times, st.text(max_size=20), st.none()), min_size=50, max_size=200))
def test_measurement_date_matches_a_strict_reading(spark, values):
    from blockscope.functions.dates import measurement_date

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", measurement_date("t").alias("d")).collect()}
    assert got == {i: _python_date(v) for i, v in enumerate(values)}
