"""Lake, file log and search index after syncs and daily loads. All measurements here are made up."""

import collections
import datetime
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from blockscope.operators.index import export_documents, index_differences
from blockscope.plans import loads
from blockscope.schema import LAKE_SCHEMA
from blockscope.sources import objectio, tables
from blockscope.sources.archive import ObjectStore
from blockscope.sources.index_sink import BulkFeed
from blockscope.sources.lake import read_lake
from blockscope.sources.listing import day_prefixes, list_prefixes
from helpers import bag


def record(status, country="IR", date="2024-01-05"):
    return json.dumps({
        "measurement_start_time": f"{date} 10:00:00", "probe_cc": country, "test_name": "signal", "test_keys": {"signal_backend_status": status}
    })


def put(root, name, lines, day="20240105", test="signal"):
    folder = f"{root}/raw/{day}/10/IR/{test}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.jsonl.gz", "wb") as file:
        file.write(gzip.compress(("\n".join(lines) + "\n").encode()) if lines else b"")


class Engine:
    """A search index that takes bulk bodies, as (index, id) to document."""

    def __init__(self):
        self.documents = {}

    def take(self, spark, folder):
        body = iter([row.value for row in spark.read.text(folder).collect()])
        for line in body:
            [(action, target)] = json.loads(line).items()
            if action == "delete":
                self.documents.pop((target["_index"], target["_id"]))
            else:
                self.documents[target["_index"], target["_id"]] = next(body)

    def matches(self, lake):
        wanted = {(row["index"], row.doc_id): row.doc for row in export_documents(lake).collect()}
        return self.documents == wanted


def feeds(folder):
    """Folders of a feed, oldest first."""
    return sorted((os.path.join(folder, name) for name in os.listdir(folder)), key=os.path.getmtime) if os.path.isdir(folder) else []


def test_lake_log_and_index_follow_the_archive(spark, tmp_dir):
    root, lake, log = f"{tmp_dir}/archive/", f"{tmp_dir}/lake", f"{tmp_dir}/log"
    loaded = spark.createDataFrame([], "path string, batch_id long, loaded_at timestamp")
    loaded.write.parquet(log)
    engine, taken = Engine(), set()

    def sync():
        listing = list_prefixes(day_prefixes(spark, "2024-01-01", "2024-01-31", root))
        due = loads.sync_lake_with_archive(spark, ObjectStore(spark, root), lake, BulkFeed(spark, f"{tmp_dir}/feed", lake), listing, log, root)
        for folder in feeds(f"{tmp_dir}/feed"):
            if folder not in taken:
                engine.take(spark, folder)
                taken.add(folder)
        assert engine.matches(read_lake(spark, lake))
        return sorted(os.path.basename(row.path).split(".")[0] for row in due.collect())

    put(root, "a", [record("ok"), record("ok"), record("blocked", date="2024-01-03")])
    put(root, "b", [record("ok", country="")])
    put(root, "c", [record("ok")])
    put(root, "other", [record("ok")], test="webconnectivity")
    assert sync() == ["a", "b", "c"]
    assert sync() == []
    put(root, "a", [record("ok"), record("blocked")])
    put(root, "b", [])
    put(root, "d", [record("ok")], day="20240109")
    later = datetime.datetime.now().timestamp() + 5
    for name in "ab":
        os.utime(f"{root}raw/20240105/10/IR/signal/{name}.jsonl.gz", (later, later))
    os.remove(f"{root}raw/20240105/10/IR/signal/c.jsonl.gz")
    assert sync() == ["a", "b", "d"]
    assert sync() == []
    rows = collections.Counter((os.path.basename(row.source_file)[0], row.status) for row in read_lake(spark, lake).collect())
    assert rows == {("a", "ok"): 1, ("a", "blocked"): 1, ("c", "ok"): 1, ("d", "ok"): 1}
    assert spark.read.parquet(log).count() == 6


def test_due_objects(spark):
    at = datetime.datetime(2024, 1, 5, 12, tzinfo=datetime.timezone.utc)
    times = {"older": "2024-01-05T13:30:00+02:00", "newer": "2024-01-05T12:30:00+00:00", "broken": "yesterday", "day": "2024-01-04", "new": "2024-01-01T00:00:00Z"}
    path = "s3a://b/raw/20240105/10/IR/signal/{}.jsonl.gz"
    listing = [(path.format(name), 1, time) for name, time in times.items()]
    listing += [(path.format("x").replace("signal", test), 1, "2024-01-01T00:00:00Z") for test in ("signal2", "webconnectivity")] + [(path.format("y") + ".tmp", 1, "")]
    log = [(path.format(name), 1, at) for name in times if name != "new"] + [(path.format("newer"), 0, at - datetime.timedelta(days=9))]
    due = loads.due_objects(spark.createDataFrame(listing, "path string, size long, last_modified string"), spark.createDataFrame(log, "path string, batch_id long, loaded_at timestamp"))
    assert sorted(row.path for row in due.collect()) == sorted(path.format(name) for name in ("newer", "broken", "day", "new"))


def test_a_daily_load_opens_each_object_once_and_clears_emptied_ones(spark, tmp_dir, monkeypatch):
    root, lake, opened = f"{tmp_dir}/archive/", f"{tmp_dir}/lake", f"{tmp_dir}/opened"
    read = objectio.read_objects

    def counted(batches):
        def noted():
            for batch in batches:
                with open(opened, "a") as file:
                    file.writelines(path + "\n" for path in batch.column("path").to_pylist())
                yield batch

        return read(noted())

    monkeypatch.setattr(objectio, "read_objects", counted)
    put(root, "a", [record("ok")] * 3)
    put(root, "b", [record("ok")] * 2)
    engine, feed = Engine(), BulkFeed(spark, f"{tmp_dir}/feed", lake)
    for content in ([record("ok")] * 3, []):
        put(root, "a", content)
        loads.ingest_day(spark, ObjectStore(spark, root), lake, feed, "20240105", "signal", root)
        with open(opened) as file:
            assert set(collections.Counter(file).values()) == {1}
        os.remove(opened)
        engine.take(spark, feeds(f"{tmp_dir}/feed")[-1])
        assert engine.matches(read_lake(spark, lake))
        assert read_lake(spark, lake).count() == 2 + len(content)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_sync_leaves_no_difference(spark, data_root, tmp_dir, scale):
    folder = os.path.join(data_root, scale)
    lake, docs = tables.lake(spark, folder), tables.index_docs(spark, folder)
    wanted = collections.Counter((row["index"], row.doc) for row in export_documents(lake).collect())
    present = collections.Counter((row["index"], row.doc) for row in docs.collect())
    expected = {(*key, "add" if wanted[key] > present[key] else "remove", abs(wanted[key] - present[key])) for key in wanted | present if wanted[key] != present[key]}
    assert set(map(tuple, loads.sync_search_index(lake, docs, f"{tmp_dir}/out").collect())) == expected
    after = spark.read.parquet(f"{tmp_dir}/out/documents")
    assert index_differences(lake, after).isEmpty()
    named = after.where("doc_id is not null")
    if scale != "odd":
        assert named.count() == named.select("doc_id").distinct().count()


def test_index_sync_in_bulk_actions(spark, tmp_dir, monkeypatch):
    from blockscope.operators import index

    monkeypatch.setattr(index, "NUMBERED_TOGETHER", 3)
    row = ("android", datetime.date(2024, 1, 5), "AS1", "IR", "net", "res", "signal", "ok", None, None, None)
    files = [f"raw/20240105/10/IR/signal/{k}.jsonl.gz" for k in range(12)]
    lake = spark.createDataFrame([(*row, name) for name in files], LAKE_SCHEMA)
    other = lake.limit(1).withColumn("status", F.lit("blocked"))
    right = export_documents(lake).limit(4)
    doc = right.first().doc
    gone, loose = doc.replace("ok", "gone"), doc.replace("ok", "loose")
    extra = [("measurements-2024", f"g{k}", gone) for k in range(8)] + [("measurements-2024", None, loose)] * 3 + [("measurements-2023", "wrong", doc)]
    extra += [("measurements-2024", "foreign", doc), ("measurements-2024", None, doc)]
    docs = spark.createDataFrame(right.collect() + extra, "index string, doc_id string, doc string")
    lake = lake.unionByName(other)
    found = {(r["index"], r.doc, r.action, r.copies) for r in loads.sync_search_index(lake, docs, f"{tmp_dir}/out").collect()}
    blocked = doc.replace("ok", "blocked")
    assert found == {
        ("measurements-2024", gone, "remove", 8), ("measurements-2024", loose, "remove", 3), ("measurements-2023", doc, "remove", 1),
        ("measurements-2024", doc, "add", 6), ("measurements-2024", blocked, "add", 1),
    }
    engine = Engine()
    engine.documents = {(r["index"], r.doc_id or f"auto {k}"): r.doc for k, r in enumerate(docs.collect())}
    engine.take(spark, f"{tmp_dir}/out/bulk")
    [request] = [json.loads(r.value) for r in spark.read.text(f"{tmp_dir}/out/delete_by_query").collect()]
    terms = {key: value for term in request["query"]["bool"]["filter"] for key, value in term["term"].items()}
    absent = {item["exists"]["field"] for item in request["query"]["bool"]["must_not"]}
    assert (request["index"], request["max_docs"], terms) == ("measurements-2024", 3, json.loads(loose))
    assert absent == {"failure", "dns_blocking", "tcp_blocking"}
    left = [(name, text) for (name, _), text in engine.documents.items() if text != loose]
    assert bag(left) == bag([(r["index"], r.doc) for r in export_documents(lake).collect()])

