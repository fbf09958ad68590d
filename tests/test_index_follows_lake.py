"""The search index after loads, reloads and restarts. All lines here are made up."""

import json
from blockscope.operators.index import export_documents
from blockscope.operators.sketches import approx_top_failures
from blockscope.plans import loads
from blockscope.sources.archive import LineTable
from blockscope.sources.index_sink import DocumentStore
from blockscope.sources.lake import read_lake

ROOT = "s3a://measure-archive/raw/20240102/03/IR"


def line(test, country="IR", status="ok"):
    return json.dumps({
        "test_name": test, "measurement_start_time": "2024-01-02 03:04:05", "probe_cc": country, "probe_asn": "AS1",
        "test_keys": {f"{test}_web_status": status, f"{test}_status": status},
    })


def archive(spark, *rows):
    return spark.createDataFrame([(f"{ROOT}/{test}/{name}.jsonl.gz", k, text) for k, (test, name, text) in enumerate(rows)], "path string, line_no long, line string")


def documents(frame):
    return sorted((row.doc_id, row.doc) for row in frame.collect())


def test_index_equals_lake_after_loads_and_reloads(spark, tmp_dir):
    lake, index = f"{tmp_dir}/lake", DocumentStore(spark, f"{tmp_dir}/index")
    first = archive(spark, ("whatsapp", "a", line("whatsapp")), ("whatsapp", "a", line("whatsapp", country="")), ("whatsapp", "b", line("whatsapp")))
    corrected = archive(spark, ("whatsapp", "a", line("whatsapp", status="blocked")))
    loads.ingest_day(spark, LineTable(first), lake, index, "20240102", "whatsapp")
    assert documents(index.read()) == documents(export_documents(read_lake(spark, lake)))
    assert index.read().count() == 3
    loads.reload_objects(spark, LineTable(corrected), lake, index, corrected.select("path"))
    assert documents(index.read()) == documents(export_documents(read_lake(spark, lake)))
    assert index.read().count() == 2


def test_each_load_keeps_the_other_objects_bad_lines(spark, tmp_dir):
    for test in ("telegram", "whatsapp", "whatsapp"):
        loads.quarantine_and_load(spark, archive(spark, (test, "a", "{broken"), (test, "a", line(test))), f"{tmp_dir}/bad", f"{tmp_dir}/lake")
    kept = spark.read.parquet(f"{tmp_dir}/bad")
    assert sorted(row.path.split("/")[-2] for row in kept.collect()) == ["telegram", "whatsapp"]


def test_a_load_without_rows_can_be_followed_by_another(spark, tmp_dir):
    for rows in ([("whatsapp", "a", "")], [("whatsapp", "b", line("whatsapp"))]):
        loads.ingest_day(spark, LineTable(archive(spark, *rows)), f"{tmp_dir}/lake", None, "20240102", "whatsapp")
    assert read_lake(spark, f"{tmp_dir}/lake").count() == 1
