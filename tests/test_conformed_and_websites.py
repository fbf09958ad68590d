"""Conformed measurements, blocked websites and server addresses against a plain Python reading of the raw lines."""

import collections
import datetime
import json
import os
import re

import duckdb
import pytest

from blockscope.operators.conformed import conformed_measurements
from blockscope.operators.endpoints import blocked_endpoints_by_country
from blockscope.operators.websites import blocked_websites_by_country
from blockscope.plans import reports
from helpers import bag

APP_PATH = re.compile(r"raw/\d{8}/[^/]*/[^/]*/(whatsapp|telegram|signal|facebookmessenger|webconnectivity)/")
#: Raw field of status, failure, DNS flag and TCP flag per app; a dot means within test_keys.
FIELDS = {
    "whatsapp": [".whatsapp_web_status", ".whatsapp_web_failure", "dns_blocking", "tcp_blocking"],
    "telegram": [".telegram_web_status", ".telegram_web_failure", ".telegram_http_blocking", ".telegram_tcp_blocking"],
    "signal": [".signal_backend_status", ".signal_backend_failure", "dns_blocking", "tcp_blocking"],
    "facebookmessenger": ["status", "failure", ".facebook_dns_blocking", ".facebook_tcp_blocking"],
}


def refuse(word):
    raise ValueError(word)


def objects(rows, *tests, number=str):
    """(path, test, object) of every JSON object in valid lines, by path, line and place."""
    for path, _, line in sorted(rows):
        found = APP_PATH.search(path)
        if not found or found[1] not in tests:
            continue
        try:
            value = json.loads(line, parse_int=number, parse_float=number, parse_constant=refuse)
        except ValueError:
            continue
        for record in value if isinstance(value, list) else [value]:
            if isinstance(record, dict):
                yield path, found[1], record


def text(value):
    if isinstance(value, (dict, list)):
        value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    elif isinstance(value, bool):
        value = str(value).lower()
    return (value or "").strip(" ") or None


def day(value):
    for pattern, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)", (1, 2, 3)), (r"(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)", (3, 2, 1))):
        found = re.match(pattern, value or "")
        if found:
            try:
                return datetime.date(*(int(found[k]) for k in order))
            except ValueError:
                return None
    return None


def conformed(rows):
    seen, out = set(), []
    for path, test, record in objects(rows, *FIELDS):
        uid = text(record.get("measurement_uid"))
        if uid in seen:
            continue
        seen |= {uid} - {None}
        keys = record.get("test_keys") if isinstance(record.get("test_keys"), dict) else {}
        status, failure, dns, tcp = (text(keys.get(f[1:]) if f[0] == "." else record.get(f)) for f in FIELDS[test])
        notes = record.get("annotations") if isinstance(record.get("annotations"), dict) else {}
        network = re.fullmatch(r"(?:as)?([0-9]+)", text(record.get("probe_asn")) or "", re.I | re.A)
        country = (text(record.get("probe_cc")) or "").upper()
        flags = [{"true": True, "1": True, "false": False, "0": False}.get((flag or "").lower()) for flag in (dns, tcp)]
        out.append((
            uid, text(notes.get("platform")), day(text(record.get("measurement_start_time"))), network and "AS" + network[1],
            country if re.fullmatch("[A-Z]{2}", country) and country != "ZZ" else None, text(record.get("probe_network_name")),
            text(record.get("resolver_network_name")), "facebook_messenger" if test == "facebookmessenger" else test,
            status and status.lower(), failure, *flags, path[path.index("raw/"):],
        ))
    return out


def websites(rows):
    counts = collections.defaultdict(list)
    for _, _, record in objects(rows, "webconnectivity", number=float):
        found = re.search("://([^/?#]*)", record.get("input") if isinstance(record.get("input"), str) else "")
        host = re.sub(":[0-9]*$", "", found[1].rsplit("@", 1)[-1]).lower() if found else ""
        keys = record.get("test_keys")
        blocking = keys.get("blocking") if isinstance(keys, dict) else None
        if host and (blocking is False or isinstance(blocking, str) and blocking != ""):
            counts[record.get("probe_cc"), host].append(blocking)
    out = []
    for key, verdicts in counts.items():
        methods = [verdict for verdict in verdicts if verdict]
        if methods:
            out.append((*key, len(verdicts), len(methods), len(methods) / len(verdicts), sorted(set(methods))))
    return out


def endpoints(rows):
    tried = collections.defaultdict(list)
    for _, _, record in objects(rows, "whatsapp", number=None):
        keys = record.get("test_keys")
        attempts = keys.get("tcp_connect") if isinstance(keys, dict) else None
        for attempt in attempts if isinstance(attempts, list) else []:
            attempt = attempt if isinstance(attempt, dict) else {}
            ip, port, status = (attempt.get(name) for name in ("ip", "port", "status"))
            status = status if isinstance(status, dict) else {}
            if isinstance(ip, str) and type(port) is int and isinstance(status.get("success"), bool):
                tried[ip, port, record.get("probe_cc")].append((status["success"], status.get("failure")))
    out = []
    for (ip, port, country), found in tried.items():
        failures = [failure for success, failure in found if not success]
        elsewhere = [success for key, others in tried.items() if key[:2] == (ip, port) and key[2] != country for success, _ in others]
        named = collections.Counter(failure for failure in failures if isinstance(failure, str))
        if failures:
            out.append((
                country, ip, port, len(found), len(failures), len(failures) / len(found),
                elsewhere.count(False) / len(elsewhere) if elsewhere else None, min(named, key=lambda name: (-named[name], name), default=None),
            ))
    return out


def raw_lines(folder):
    return duckdb.sql(f"SELECT path, line_no, line FROM '{os.path.join(folder, 'archive_lines.parquet')}'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = raw_lines(folder)
    assert bag(reports.conformed_measurements(spark, folder).collect()) == bag(conformed(rows))
    assert bag(reports.blocked_websites_by_country(spark, folder).collect()) == bag(websites(rows))
    assert bag(reports.blocked_endpoints_by_country(spark, folder).collect()) == bag(endpoints(rows))


# The lines below are made up for these tests.


def table(spark, test, lines, day="20240105"):
    rows = [(f"s3a://b/raw/{day}/23/NA/{test}/{k // 3}.jsonl.gz", k % 3, line) for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, line string"), rows


def test_odd_spellings_and_a_very_common_id(spark):
    records = [
        {"measurement_uid": "a", "probe_asn": asn, "probe_cc": cc, "measurement_start_time": time, "test_keys": {"signal_backend_status": " OK "}}
        for asn, cc, time in [
            ("as7", "de", "2024-1-5T10:00:00Z"), (7, " DE ", "05/01/2024 10:00"), ("AS 7", "DEU", "2024-02-30 10:00:00"), ("7x", "ZZ", "2024-01-123"), ("", "é1", None)
        ]
    ]
    distinct = [dict(record, measurement_uid=f"u{k}") for k, record in enumerate(records)]
    nameless = [{"probe_cc": "IR", "dns_blocking": flag} for flag in (True, "TRUE", 1, 0, "no", None)] * 2
    odd = [{"test_keys": "text", "measurement_uid": " "}, {"test_keys": [1], "measurement_uid": ""}, {"annotations": "x"}]
    lines = [json.dumps(record) for record in [*records * 40, *distinct, *nameless, *odd]]
    lines += [json.dumps([5, distinct[0], {"measurement_uid": "in array"}, "{"]), "{broken", "", "7", '{"measurement_uid":"b"} x', "[]"]
    frame, rows = table(spark, "signal", lines)
    found = conformed_measurements(frame.repartition(5)).collect()
    assert bag(found) == bag(conformed(rows))
    assert sum(row.measurement_uid == "a" for row in found) == 1


def test_false_and_its_text_differ(spark):
    inputs = ["http://User:pw@Site.Example:8080/a@b", "https://site.example?x", "site.example/", "http://:80/", None, "http://[::1]:443/x"]
    verdicts = [False, "false", "dns", "", None, True, 0, {"dns": 1}, "tcp_ip"]
    lines = [json.dumps({"input": url, "probe_cc": "IR", "test_keys": {"blocking": verdict}}) for url in inputs for verdict in verdicts]
    lines += [json.dumps([{"input": inputs[0], "test_keys": {"blocking": "dns"}}] * 2), json.dumps({"input": inputs[0], "test_keys": "dns"})]
    frame, rows = table(spark, "webconnectivity", lines)
    found = blocked_websites_by_country(frame).collect()
    assert bag(found) == bag(websites(rows))
    assert {tuple(row.methods) for row in found if row.country} == {("dns", "false", "tcp_ip")}


def test_only_typed_attempts_count(spark):
    good = {"ip": "192.0.2.1", "port": 443, "status": {"success": False, "failure": "timeout"}}
    changes = [
        {}, {}, {"status": {"success": False, "failure": "reset"}}, {"status": {"success": False, "failure": "reset"}}, {"status": {"success": True, "failure": "timeout"}},
        {"status": {"success": False, "failure": None}}, {"status": {"success": False, "failure": 5}}, {"status": {"success": "false"}}, {"status": "x"}, {"status": None},
        {"port": "443"}, {"port": 443.0}, {"port": 443.5}, {"port": None}, {"port": True}, {"port": 80, "status": {"success": False}}, {"ip": 1}, {"ip": None}, {"ip": ""},
    ]
    attempts = [dict(good, **change) for change in changes] + ["text", 5, None, [good]]
    records = [{"probe_cc": country, "test_keys": {"tcp_connect": attempts}} for country in ("IR", "IR", "DE", None, "")]
    records += [{"probe_cc": "FR", "test_keys": {"tcp_connect": [dict(good, status={"success": True})]}}, {"test_keys": {"tcp_connect": good}}]
    records += [{"test_keys": "text"}, {"test_keys": [good]}, {"test_keys": {"tcp_connect": None}}, {"test_keys": {}}, {}]
    frame, rows = table(spark, "whatsapp", [json.dumps(record) for record in records] + [json.dumps(records[:2]), json.dumps(records[0])[:-1]])
    found = blocked_endpoints_by_country(frame).collect()
    assert bag(found) == bag(endpoints(rows))
    assert {row.main_failure for row in found if row.ip and row.port == 443} == {"reset"}
