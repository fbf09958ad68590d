"""Raw-line reports against a brute-force reading with Python's json module."""

import collections
import datetime
import json
import os
import re

import duckdb
import pytest

from blockscope.plans import reports

TESTS = ["whatsapp", "telegram", "facebookmessenger", "webconnectivity", "signal"]
APPS = ["whatsapp", "telegram", "signal", "facebookmessenger"]


def _lines(folder):
    q = f"SELECT path, line_no, line FROM read_parquet('{os.path.join(folder, 'archive_lines.parquet')}')"
    return duckdb.sql(q).fetchall()


def _kind(line):
    if line.strip() == "":
        return "empty"
    try:
        v = json.loads(line)
    except ValueError:
        return "invalid_json"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list) and all(isinstance(e, dict) for e in v):
        return "object_array"
    return "not_object"


def _date(t):
    if not isinstance(t, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        return None
    try:
        return datetime.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
    except ValueError:
        return None


def _where(p):
    day = datetime.datetime.strptime(re.search(r"raw/(\d{8})/", p).group(1), "%Y%m%d").date()
    test = re.search(r"raw/\d{8}/[^/]*/[^/]*/([^/]*)/", p).group(1)
    return day, test


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_quality_report(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    exp = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for p, _, line in _lines(sf001):
        day, test = _where(p)
        if test not in TESTS:
            continue
        c = exp[(day, test)]
        c[0] += 1
        k = _kind(line)
        if k == "empty":
            c[1] += 1
        elif k in ("invalid_json", "not_object"):
            c[2] += 1
        elif k == "object":
            d = _date(json.loads(line).get("measurement_start_time"))
            if d is None:
                c[3] += 1
            elif d < day:
                c[4] += 1
    got = {(r[0], r[1]): list(r[2:]) for r in reports.raw_quality_report(spark, sf001).collect()}
    assert got == dict(exp)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_bad_lines(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    exp = {}
    for p, n, line in _lines(sf001):
        _, test = _where(p)
        if test not in APPS:
            continue
        k = _kind(line)
        if k in ("empty", "invalid_json"):
            exp[(p, n)] = k
        elif k != "object":
            exp[(p, n)] = "not_object"
        else:
            o = json.loads(line)
            if _date(o.get("measurement_start_time")) is None:
                exp[(p, n)] = "bad_time"
            elif o.get("test_name") is None:
                exp[(p, n)] = "no_test_name"
    got = {(r[0], r[1]): r[2] for r in reports.quarantine_bad_lines(spark, sf001).collect()}
    assert got == exp


def test_schema_drift_report_counts_top_level_keys(spark, sf001):
    exp = collections.Counter()
    for p, _, line in _lines(sf001):
        _, test = _where(p)
        if test in TESTS and _kind(line) == "object":
            for k in set(json.loads(line)):
                exp[(test, k)] += 1
    got = {(r[0], r[1]): r[2] for r in reports.schema_drift_report(spark, sf001).collect()}
    assert got == dict(exp)
    declared = {(r[0], r[1]) for r in reports.schema_drift_report(spark, sf001).collect() if r[3]}
    assert ("telegram", "test_keys") in declared
    assert ("whatsapp", "dns_blocking") in declared
    assert not any(t == "webconnectivity" for t, _ in declared)


def test_json_is_read_strictly(spark):
    from blockscope.functions.jsontext import json_kind
    from blockscope.sources.archive import parse_records, record_count

    # Made-up lines; each of the first group breaks one rule of JSON that lenient readers forgive.
    bad = ["{'probe_cc':'IR'}", '{"probe_cc":"IR","x":NaN,"probe_asn":"AS1"}', '{"probe_cc":"I\tR"}', '{"probe_cc":"IR"}]', '{}, {}', '{}, "b": 1', "{} x"]
    good = {'{"a":{"b":[1,2]},"a":null}': "object", '[{"a":1},{}]': "object_array", "[1]": "not_object", "null": "not_object", " ": "empty"}
    lines = spark.createDataFrame([("p", text) for text in [*bad, *good]], "path string, line string")
    kinds = {row.line: row.kind for row in lines.select("line", json_kind("line").alias("kind")).collect()}
    assert kinds == dict.fromkeys(bad, "invalid_json") | good
    read = parse_records(lines, keep=["line"]).select("line", "r.probe_cc", "r.probe_asn").collect()
    assert {tuple(row)[1:] for row in read if row.line in bad[:3]} == {(None, None), ("IR", None)}
    counted = {row.line: row.n for row in lines.select("line", record_count().alias("n")).collect()}
    assert counted == {text: sum(row.line == text for row in read) for text in counted}
