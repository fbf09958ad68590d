"""File-system archives: listing, reading objects, and streams that restart."""

import gzip
import json
import os

from blockscope.operators.summary import blocking_summary
from blockscope.sources.archive import LineTable, ObjectStore, lake_rows, normalize_lines
from blockscope.sources.listing import day_prefixes, list_prefixes
from helpers import bag

# Made-up measurements, shaped like real archive records.


def record(cc, status):
    return json.dumps({
        "annotations": {"platform": "android"},
        "measurement_start_time": "2024-01-05 10:00:00",
        "probe_asn": "AS1", "probe_cc": cc, "probe_network_name": "net", "resolver_network_name": "res",
        "test_name": "signal", "test_keys": {"signal_backend_status": status},
    })


def put(root, rel, lines, compress=True):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode() if lines else b""
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if compress and data else data)
    return path


def test_listing_and_reading_objects(spark, tmp_dir):
    root = tmp_dir + "/"
    a = put(root, "raw/20240105/10/IR/signal/a.jsonl.gz", [record("IR", "ok"), "", record("IR", "blocked")])
    put(root, "raw/20240105/10/IR/signal/empty.jsonl.gz", [])
    put(root, "raw/20240105/10/IR/signal2/x.jsonl.gz", [record("IR", "ok")])
    put(root, "raw/20240106/10/TR/telegram/t.tar.gz", ["junk"], compress=False)
    listed = list_prefixes(day_prefixes(spark, "2024-01-04", "2024-01-06", root)).collect()
    names = sorted(os.path.basename(r["path"]) for r in listed)
    assert names == ["a.jsonl.gz", "empty.jsonl.gz", "t.tar.gz", "x.jsonl.gz"]
    sizes = {os.path.basename(r["path"]): r["size"] for r in listed}
    assert sizes["empty.jsonl.gz"] == 0
    assert all(r["last_modified"].endswith("+00:00") for r in listed)

    store = ObjectStore(spark, root)
    day = store.day("20240105", "signal").orderBy("line_no").collect()
    assert [(r["path"], r["line_no"]) for r in day] == [(root + "raw/20240105/10/IR/signal/a.jsonl.gz", i) for i in range(3)]
    assert store.days_with_objects("20240101", "20240131") == ["20240105", "20240106"]
    paths = spark.createDataFrame([(root + "raw/20240105/10/IR/signal/a.jsonl.gz",), (root + "raw/gone.jsonl.gz",)], "path string")
    rows = lake_rows(normalize_lines(store.objects(paths), root)).collect()
    assert sorted(r["status"] for r in rows) == ["blocked", "ok"]
    assert {r["source_file"] for r in rows} == {"raw/20240105/10/IR/signal/a.jsonl.gz"}
    assert os.path.exists(a)


def test_line_table_selects_objects_and_days(spark):
    lines = spark.createDataFrame(
        [("s3a://b/raw/20240105/1/IR/signal/a.jsonl.gz", 0, record("IR", "ok")),
         ("s3a://b/raw/20240106/1/IR/signal/b.jsonl.gz", 0, record("IR", "ok")),
         ("s3a://b/raw/20240105/1/IR/whatsapp/c.jsonl.gz", 0, record("IR", "ok"))],
        "path string, line_no bigint, line string",
    )
    t = LineTable(lines)
    assert [r["path"] for r in t.day("20240105", "signal").collect()] == ["s3a://b/raw/20240105/1/IR/signal/a.jsonl.gz"]
    assert t.days_with_objects("20240101", "20240105") == ["20240105"]


def test_object_reader_streams_lines_in_bounded_batches(tmp_dir):
    import pyarrow as pa

    from blockscope.sources.objectio import read_objects

    path = os.path.join(tmp_dir, "raw/20240105/10/IR/signal/crlf.jsonl.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(gzip.compress(b'{"a":1}\r\n{"a":2}\r{"a":3}\n\n{"a":\xff}'))
    paths = pa.RecordBatch.from_arrays([pa.array([path, path + ".gone"])], names=["path"])
    out = list(read_objects(iter([paths]), lines_per_batch=2))
    assert [b.num_rows for b in out] == [2, 2, 1]
    rows = [r for b in out for r in zip(b.column("line_no").to_pylist(), b.column("line").to_pylist())]
    assert rows == [(0, '{"a":1}'), (1, '{"a":2}'), (2, '{"a":3}'), (3, ""), (4, '{"a":�}')]


def test_day_prefixes_cover_every_calendar_day(spark):
    year = day_prefixes(spark, "2024-01-01", "2024-12-31", "s3a://bucket/")
    assert year.count() == 366
    first = year.orderBy("day").first()
    assert first["prefix"] == "s3a://bucket/raw/20240101/"
    assert day_prefixes(spark, "2020-01-01", "2025-12-31", "s3a://bucket").count() == 2192


def test_command_line_daily_load(spark, tmp_dir):
    from blockscope.__main__ import main
    from blockscope.sources.lake import read_lake

    archive = tmp_dir + "/archive"
    put(archive, "raw/20240105/10/IR/signal/a.jsonl.gz", [record("IR", "ok"), record("IR", "blocked")])
    put(archive, "raw/20240105/11/TR/whatsapp/b.jsonl.gz", [])
    main(["daily", "--archive", archive, "--lake", tmp_dir + "/lake", "--index", tmp_dir + "/index", "--day", "20240105"])
    rows = read_lake(spark, tmp_dir + "/lake").collect()
    assert sorted(r["status"] for r in rows) == ["blocked", "ok"]
    assert {r["source_file"] for r in rows} == {"raw/20240105/10/IR/signal/a.jsonl.gz"}
    main(["daily", "--archive", archive, "--lake", tmp_dir + "/lake", "--index", tmp_dir + "/index", "--day", "20240105"])
    assert len(read_lake(spark, tmp_dir + "/lake").collect()) == 2


def test_command_line_backfill_compact_and_reindex(spark, tmp_dir):
    from blockscope.__main__ import main
    from blockscope.sources.index_sink import DocumentStore
    from blockscope.sources.lake import partition_files, read_lake

    archive, lake, manifests, index = (f"{tmp_dir}/{name}" for name in ("archive", "lake", "manifests", "index"))
    put(archive, "raw/20240105/10/IR/signal/a.jsonl.gz", [record("IR", "ok"), record("IR", "blocked")])
    main(["manifests", "--archive", archive, "--manifests", manifests, "--year", "2024"])
    main(["backfill", "--archive", archive, "--manifests", manifests, "--lake", lake, "--year", "2024"])
    # The same two rows again, as a second file of their partition.
    rows = spark.createDataFrame(read_lake(spark, lake).collect(), read_lake(spark, lake).schema)
    rows.coalesce(1).write.partitionBy("date", "country", "application").mode("append").parquet(lake)
    assert partition_files(spark, lake).first()["n_files"] == 2
    main(["compact", "--lake", lake])
    assert partition_files(spark, lake).first()["n_files"] == 1
    assert bag(read_lake(spark, lake).collect()) == bag(rows.collect() * 2)
    # A load into the compacted lake replaces the object's rows.
    main(["daily", "--archive", archive, "--lake", lake, "--index", index, "--day", "20240105"])
    assert bag(read_lake(spark, lake).collect()) == bag(rows.collect())
    main(["reindex", "--lake", lake, "--index", index, "--bulk", f"{tmp_dir}/bulk"])
    assert DocumentStore(spark, index).read().count() == 2
    assert spark.read.text(f"{tmp_dir}/bulk").count() == 4


def test_listing_manifests_and_bulk_load_from_files(spark, tmp_dir):
    from blockscope.plans import loads
    from blockscope.sources.lake import read_lake

    root = tmp_dir + "/archive/"
    put(root, "raw/20240105/10/IR/signal/a.jsonl.gz", [record("IR", "ok"), record("IR", "ok")])  # a real copy
    put(root, "raw/20241231/23/TR/signal/b.jsonl.gz", [record("TR", "blocked")])
    put(root, "raw/20250101/00/TR/signal/c.jsonl.gz", [record("TR", "ok")])  # other year
    put(root, "raw/20240105/10/IR/signal/d.jsonl.gz.tmp", [record("IR", "ok")])  # leftover, not listed
    put(root, "raw/20240105/10/IR/whatsapp/e.jsonl.gz", [record("IR", "ok")])  # other app
    listing = list_prefixes(day_prefixes(spark, "2024-01-01", "2025-01-31", root))
    manifests = tmp_dir + "/manifests"
    rows = loads.extract_file_manifests(listing, manifests, years=[2024, 2025]).collect()
    assert sorted((r["year"], r["test"], os.path.basename(r["path"])) for r in rows) == [
        (2024, "signal", "a.jsonl.gz"), (2024, "signal", "b.jsonl.gz"),
        (2024, "whatsapp", "e.jsonl.gz"), (2025, "signal", "c.jsonl.gz"),
    ]
    lake = tmp_dir + "/lake"
    loads.bulk_ingest(spark, ObjectStore(spark, root), manifests, lake, 2024, "signal", root)
    loads.bulk_ingest(spark, ObjectStore(spark, root), manifests, lake, 2024, "signal", root)  # rerun
    got = sorted((r["country"], r["status"], r["source_file"]) for r in read_lake(spark, lake).collect())
    assert got == [
        ("IR", "ok", "raw/20240105/10/IR/signal/a.jsonl.gz"),
        ("IR", "ok", "raw/20240105/10/IR/signal/a.jsonl.gz"),
        ("TR", "blocked", "raw/20241231/23/TR/signal/b.jsonl.gz"),
    ]
