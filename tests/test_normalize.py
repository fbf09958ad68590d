"""Raw JSON lines to measurement rows: mapping, dates, odd lines."""

import datetime
import json
import os
import re

import duckdb
import pytest

from blockscope.plans import reports
from blockscope.sources.archive import lake_rows, normalize_lines
from helpers import bag

# Made-up archive paths and records, shaped like real ones.
ROOT = "s3a://archive-for-tests/"


def path(test, day="20240105", cc="NA"):
    return f"{ROOT}raw/{day}/23/{cc}/{test}/{day}23_{cc}_{test}.n00.0.jsonl.gz"


def envelope(test_name, **extra):
    rec = {
        "annotations": {"platform": "android"},
        "measurement_start_time": "2024-01-05 23:59:59",
        "probe_asn": "AS64496",
        "probe_cc": "NA",
        "probe_network_name": "net-0",
        "resolver_network_name": "resolver-1",
        "test_name": test_name,
    }
    rec.update(extra)
    return rec


def run(spark, rows):
    df = spark.createDataFrame(
        [(p, i, line) for i, (p, line) in enumerate(rows)], "path string, line_no bigint, line string"
    )
    return [r.asDict() for r in lake_rows(normalize_lines(df, ROOT)).collect()]


def test_telegram_line_maps_http_flag_to_dns_blocking(spark):
    rec = envelope(
        "telegram",
        test_keys={
            "telegram_http_blocking": True,
            "telegram_tcp_blocking": False,
            "telegram_web_failure": "connection_reset",
            "telegram_web_status": "blocked",
        },
    )
    [row] = run(spark, [(path("telegram"), json.dumps(rec))])
    assert row == {
        "platform": "android",
        "date": datetime.date(2024, 1, 5),
        "autonomous_system_number": "AS64496",
        "country": "NA",
        "telecommunication_company": "net-0",
        "resolver_network": "resolver-1",
        "application": "telegram",
        "status": "blocked",
        "failure": "connection_reset",
        "dns_blocking": "true",
        "tcp_blocking": "false",
        "source_file": "raw/20240105/23/NA/telegram/2024010523_NA_telegram.n00.0.jsonl.gz",
    }


def test_every_app_reads_its_own_fields(spark):
    keys = {
        "whatsapp_web_status": "w-s", "whatsapp_web_failure": "w-f",
        "signal_backend_status": "s-s", "signal_backend_failure": "s-f",
        "facebook_dns_blocking": "f-d", "facebook_tcp_blocking": "f-t",
        "telegram_web_status": "t-s", "telegram_web_failure": "t-f",
        "telegram_http_blocking": "t-h", "telegram_tcp_blocking": "t-t",
    }
    top = {"dns_blocking": "top-d", "tcp_blocking": "top-t", "status": "top-s", "failure": "top-f"}
    got = {}
    for d in ["whatsapp", "telegram", "signal", "facebookmessenger"]:
        [row] = run(spark, [(path(d), json.dumps(envelope(d, test_keys=keys, **top)))])
        got[d] = (row["status"], row["failure"], row["dns_blocking"], row["tcp_blocking"])
    assert got == {
        "whatsapp": ("w-s", "w-f", "top-d", "top-t"),
        "telegram": ("t-s", "t-f", "t-h", "t-t"),
        "signal": ("s-s", "s-f", "top-d", "top-t"),
        "facebookmessenger": ("top-s", "top-f", "f-d", "f-t"),
    }


def test_leaves_become_text_and_key_case_matters(spark):
    rec = envelope("signal", test_keys={"signal_backend_status": 1}, dns_blocking={"a": [1, 2]})
    rec["Probe_CC"] = rec.pop("probe_cc")
    [row] = run(spark, [(path("signal"), json.dumps(rec, separators=(",", ":")))])
    assert row["status"] == "1"
    assert row["dns_blocking"] == '{"a":[1,2]}'
    assert row["country"] is None


def test_dates_other_than_the_exact_layout_are_null(spark):
    times = ["2024-01-05T10:00:00Z", "2024-01-05 10:00:00.123", "2024-02-30 00:00:00", "", "2024-1-5 1:02:03"]
    rows = run(spark, [(path("whatsapp"), json.dumps(envelope("whatsapp", measurement_start_time=t))) for t in times])
    assert [r["date"] for r in rows] == [None] * len(times)


def test_blank_lines_give_nothing_and_arrays_give_one_row_each(spark):
    a = envelope("whatsapp", probe_cc="A1")
    b = envelope("whatsapp", probe_cc="B2")
    rows = run(spark, [
        (path("whatsapp"), ""),
        (path("whatsapp"), "   "),
        (path("whatsapp"), json.dumps([a, b])),
        (path("whatsapp"), json.dumps(a)),
        (path("whatsapp"), json.dumps(a)),
    ])
    assert sorted(r["country"] for r in rows) == ["A1", "A1", "A1", "B2"]


def test_broken_line_keeps_fields_read_before_the_error(spark):
    line = json.dumps(envelope("whatsapp"))[:-40]
    rows = run(spark, [(path("whatsapp"), line), (path("whatsapp"), "<html>502</html>")])
    assert len(rows) == 2
    kept = [r for r in rows if r["platform"] is not None]
    assert kept and kept[0]["autonomous_system_number"] == "AS64496"


def test_other_test_directories_are_ignored(spark):
    rows = run(spark, [
        (path("webconnectivity"), json.dumps(envelope("web_connectivity"))),
        (path("signal2"), json.dumps(envelope("signal"))),
    ])
    assert rows == []


def _python_rows(folder):
    """Independent reading of the valid lines with Python's json module."""
    fields = {
        "whatsapp": ("k:whatsapp_web_status", "k:whatsapp_web_failure", "t:dns_blocking", "t:tcp_blocking"),
        "telegram": ("k:telegram_web_status", "k:telegram_web_failure", "k:telegram_http_blocking", "k:telegram_tcp_blocking"),
        "signal": ("k:signal_backend_status", "k:signal_backend_failure", "t:dns_blocking", "t:tcp_blocking"),
        "facebookmessenger": ("t:status", "t:failure", "k:facebook_dns_blocking", "k:facebook_tcp_blocking"),
    }

    def text(v):
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return json.dumps(v)

    def day(t):
        if not isinstance(t, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            return None
        try:
            return datetime.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
        except ValueError:
            return None

    out, broken = [], 0
    q = f"SELECT path, line FROM read_parquet('{os.path.join(folder, 'archive_lines.parquet')}')"
    for p, line in duckdb.sql(q).fetchall():
        m = re.search(r"raw/\d{8}/[^/]*/[^/]*/([^/]*)/", p)
        d = m.group(1) if m else None
        if d not in fields or line.strip() == "":
            continue
        try:
            value = json.loads(line)
        except ValueError:
            broken += 1
            continue
        for o in value if isinstance(value, list) else [value]:
            o = o if isinstance(o, dict) else {}
            keys = o.get("test_keys") if isinstance(o.get("test_keys"), dict) else {}
            ann = o.get("annotations") if isinstance(o.get("annotations"), dict) else {}

            def get(ref):
                where, name = ref.split(":")
                return text((keys if where == "k" else o).get(name))

            out.append((
                text(ann.get("platform")), day(o.get("measurement_start_time")), text(o.get("probe_asn")),
                text(o.get("probe_cc")), text(o.get("probe_network_name")), text(o.get("resolver_network_name")),
                text(o.get("test_name")), *[get(r) for r in fields[d]], re.sub(r"^.*?(raw/\d{8}/)", r"\1", p),
            ))
    return out, broken


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_lines_match_an_independent_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected, broken = _python_rows(folder)
    got = bag(reports.normalize_archive(spark, folder).collect())
    exp = bag(expected)
    assert not exp - got
    # Every broken line gives exactly one further row.
    assert sum((got - exp).values()) == broken


def test_mixed_array_gives_one_row_per_element(spark):
    a = envelope("whatsapp", probe_cc="A1")
    rows = run(spark, [(path("whatsapp"), json.dumps([a, 5, None]))])
    assert sorted(str(r["country"]) for r in rows) == ["A1", "None", "None"]


def test_normalize_app_and_union_apps(spark):
    from blockscope.sources.archive import normalize_app, union_apps

    keys = {"whatsapp_web_status": "ok", "signal_backend_status": "blocked"}
    lines = spark.createDataFrame(
        [(path("whatsapp"), 0, json.dumps(envelope("whatsapp", test_keys=keys))),
         (path("signal"), 0, json.dumps(envelope("signal", test_keys=keys)))],
        "path string, line_no bigint, line string",
    )
    wa = normalize_app(lines, "whatsapp", ROOT)
    sg = normalize_app(lines, "signal", ROOT)
    assert [r["status"] for r in wa.collect()] == ["ok"]
    both = union_apps(wa, sg.select(*reversed(sg.columns)))
    assert sorted((r["application"], r["status"]) for r in both.collect()) == [("signal", "blocked"), ("whatsapp", "ok")]


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    from blockscope.plans import reports

    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for tz in ["UTC", "Asia/Kolkata", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            out.append((bag(reports.normalize_archive(spark, folder).collect()),
                        bag(reports.export_search_documents(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out[0] == out[1] == out[2]


def test_results_do_not_depend_on_ansi_mode(spark, data_root):
    from blockscope.plans import reports

    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        out = []
        for ansi in ["true", "false"]:
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            out.append((bag(reports.normalize_archive(spark, folder).collect()),
                        bag(reports.blocking_summary_country_app(spark, folder).collect()),
                        bag(reports.raw_quality_report(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert out[0] == out[1]
