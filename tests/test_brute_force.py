"""Reports without reference SQL, against brute force over the same tables."""

import collections
import json
import os
import re

import duckdb

from blockscope.plans import reports

COLS = ["platform", "date", "autonomous_system_number", "country", "telecommunication_company",
        "resolver_network", "application", "status", "failure", "dns_blocking", "tcp_blocking"]


def _lake(folder):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(folder, 'measurement_lake.parquet')}')").fetchall()


def _doc(r):
    d = {c: (v.isoformat() if c == "date" else v) for c, v in zip(COLS, r[:11]) if v is not None}
    return json.dumps(d, separators=(",", ":"), ensure_ascii=False)


def _index(r):
    return "measurements-" + (f"{r[1].year:04d}" if r[1] else "undated")


def test_lake_index_reconcile(spark, sf001):
    lake = collections.Counter((_index(r), _doc(r)) for r in _lake(sf001))
    q = f"SELECT index, doc FROM read_parquet('{os.path.join(sf001, 'index_docs.parquet')}')"
    held = collections.Counter(duckdb.sql(q).fetchall())
    exp = collections.defaultdict(lambda: [0, 0, 0, 0])
    for k in set(lake) | set(held):
        a, b = lake[k], held[k]
        e = exp[k[0]]
        e[0] += a
        e[1] += b
        e[2] += max(a - b, 0)
        e[3] += max(b - a, 0)
    got = {r[0]: list(r[1:]) for r in reports.lake_index_reconcile(spark, sf001).collect()}
    assert got == dict(exp)


def test_export_documents_cover_every_row_with_distinct_ids(spark, sf001):
    docs = reports.export_search_documents(spark, sf001).collect()
    assert collections.Counter((r[0], r[2]) for r in docs) == collections.Counter(
        (_index(r), _doc(r)) for r in _lake(sf001)
    )
    assert len({r[1] for r in docs}) == len(docs)


def test_stratified_sample_quotas_and_multiplicities(spark, sf001):
    lake = _lake(sf001)
    sample = [tuple(r) for r in reports.stratified_sample_measurements(spark, sf001).collect()]
    strata = collections.Counter((r[3], r[6]) for r in lake)
    drawn = collections.Counter((r[3], r[6]) for r in sample)
    assert drawn == {k: (n + 99) // 100 for k, n in strata.items()}
    assert not collections.Counter(sample) - collections.Counter(lake)
    again = [tuple(r) for r in reports.stratified_sample_measurements(spark, sf001).collect()]
    assert collections.Counter(sample) == collections.Counter(again)


def test_file_load_audit(spark, sf001):
    rows = reports.normalize_archive(spark, sf001).collect()
    records = collections.Counter(r["source_file"] for r in rows)
    held = collections.Counter(r[11] for r in _lake(sf001))
    q = f"SELECT DISTINCT path FROM read_parquet('{os.path.join(sf001, 'archive_lines.parquet')}')"
    app = re.compile(r"raw/\d{8}/[^/]*/[^/]*/(whatsapp|telegram|signal|facebookmessenger)/")
    exp = {}
    for (p,) in duckdb.sql(q).fetchall():
        if not app.search(p):
            continue
        rel = re.sub(r"^.*?(raw/\d{8}/)", r"\1", p)
        n_rec, n_lake = records[rel], held[rel]
        status = "not_loaded" if n_lake == 0 and n_rec > 0 else ("match" if n_lake == n_rec else "differs")
        exp[p] = (n_rec, n_lake, status)
    got = {r[0]: (r[1], r[2], r[3]) for r in reports.file_load_audit(spark, sf001).collect()}
    assert got == exp


def test_object_drift_report(spark, sf001):
    fresh = collections.Counter()
    for r in reports.normalize_archive(spark, sf001).collect():
        fresh[(r["source_file"], _doc(tuple(r)))] += 1
    held = collections.Counter((r[11], _doc(r)) for r in _lake(sf001))
    per = collections.defaultdict(lambda: [0, 0, 0, 0])
    for k in set(fresh) | set(held):
        f, h = fresh[k], held[k]
        e = per[k[0]]
        e[0] += h
        e[1] += f
        e[2] += max(h - f, 0)
        e[3] += max(f - h, 0)
    exp = {s: v for s, v in per.items() if v[0] > 0 and v[1] > 0}
    got = {r[0]: list(r[1:]) for r in reports.object_drift_report(spark, sf001).collect()}
    assert got == exp
