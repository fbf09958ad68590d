"""Lake writes and merges: late rows, reruns, other apps, emptied partitions."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from blockscope.operators.index import export_documents
from blockscope.schema import LAKE_SCHEMA
from blockscope.plans.loads import compact_lake
from blockscope.sources.lake import lake_keys, merge_objects, read_lake, write_lake

D1, D2 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)


def row(date, app="signal", country="IR", status="ok", src="raw/20240102/00/IR/signal/a.jsonl.gz"):
    return ("android", date, "AS1", country, "net", "res", app, status, None, None, None, src)


def df(spark, rows):
    return spark.createDataFrame(rows, LAKE_SCHEMA)


def sources(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "source_file string")


def lake_bag(spark, root):
    return sorted(tuple(r) for r in read_lake(spark, root).collect())


def test_overwrite_keeps_other_apps_and_an_empty_write_changes_nothing(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, "signal")]), root)
    write_lake(df(spark, [row(D1, "telegram", src="t")]), root)
    write_lake(df(spark, []), root)
    assert {r[6] for r in lake_bag(spark, root)} == {"signal", "telegram"}


def test_only_a_lake_with_rows_has_partitions_replaced(spark, tmp_dir, monkeypatch):
    modes, set_mode = [], DataFrameWriter.mode
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, mode: (modes.append(mode), set_mode(self, mode))[1])
    root = tmp_dir + "/lake"
    for status in ("ok", "blocked"):
        write_lake(df(spark, [row(D1, status=status)]), root)
    assert [mode for mode in modes if mode] == ["append", "overwrite"]
    assert [r.status for r in read_lake(spark, root).collect()] == ["blocked"]


def test_one_task_writes_all_partitions_of_a_date(spark, tmp_dir):
    rows = [row(date, country=country) for date in (D1, D2) for country in ("IR", "RU", "CN", "DE", "FR", "BR", "IN", "US")]
    write_lake(df(spark, rows), f"{tmp_dir}/lake", tasks=8)
    for date in (D1, D2):
        files = list(Path(tmp_dir, "lake", f"date={date}").rglob("*.parquet"))
        assert len(files) == 8
        assert len({file.name.split("-")[1] for file in files}) == 1


@pytest.mark.parametrize("keys", [["date"], ["date", "application"]])
def test_a_lake_with_coarser_partitions_has_fewer_files_and_merges_alike(spark, tmp_dir, keys):
    root = f"{tmp_dir}/lake"
    others = [row(D1, app, country, src="old") for app in ("signal", "telegram") for country in ("IR", "", None)]
    write_lake(df(spark, [*others, row(D2, src="a")]), root, tasks=2, keys=keys)
    assert lake_keys(spark, root) == keys
    assert len(list(Path(root).rglob("*.parquet"))) == (2 if keys == ["date"] else 3)
    # The object's only row moves to the other date, whose rows stay; its old date is emptied.
    for _ in range(2):
        merge_objects(spark, root, df(spark, [row(D1, status="blocked", src="a")]), sources(spark, "a"))
    kept = [row(D1, app, country or None, src="old") for app in ("signal", "telegram") for country in ("IR", "", None)]
    expected = sorted([*kept, row(D1, status="blocked", src="a")], key=str)
    assert sorted(map(tuple, read_lake(spark, root).collect()), key=str) == expected
    assert lake_keys(spark, root) == keys


def test_compaction_joins_the_files_of_a_coarser_partition(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    for country in ("IR", "RU"):
        df(spark, [row(D1, country=country)]).coalesce(1).write.partitionBy("date").mode("append").parquet(root)
    assert sorted(r.country for r in compact_lake(spark, root).collect()) == ["IR", "RU"]
    assert len(list(Path(root).rglob("*.parquet"))) == 1


def test_merge_adds_a_late_row_beside_existing_rows(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, src="old")]), root)
    new = [row(D2, src="day2"), row(D1, src="day2")]  # one row dated a day early
    merge_objects(spark, root, df(spark, new), sources(spark, "day2"))
    got = lake_bag(spark, root)
    assert sorted((r[1], r[11]) for r in got) == [(D1, "day2"), (D1, "old"), (D2, "day2")]


def test_merge_leaves_no_staged_files(spark, tmp_dir):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = {path.name for path in folder.iterdir()}
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, src="old")]), root)
    merge_objects(spark, root, df(spark, [row(D2, src="new")]), sources(spark, "new"))
    assert {path.name for path in folder.iterdir()} == before


def test_rerun_and_replay_leave_the_lake_unchanged(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, src="x"), row(D1, src="x")]), root)
    batch = df(spark, [row(D1, src="y"), row(D1, src="y")])  # identical rows are real
    merge_objects(spark, root, batch, sources(spark, "y"))
    once = lake_bag(spark, root)
    merge_objects(spark, root, batch, sources(spark, "y"))
    assert lake_bag(spark, root) == once
    assert len(once) == 4


def test_reload_empties_a_partition_whose_rows_moved(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, src="x"), row(D2, country=None, src="x"), row(D2, src="other")]), root)
    # The object now gives one row dated D2; its D1 and NULL-country rows must go.
    merge_objects(spark, root, df(spark, [row(D2, src="x")]), sources(spark, "x"))
    got = lake_bag(spark, root)
    assert sorted((r[1], r[3], r[11]) for r in got) == [(D2, "IR", "other"), (D2, "IR", "x")]


def test_object_without_rows_loses_its_old_rows(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, src="gone"), row(D1, src="kept")]), root)
    merge_objects(spark, root, df(spark, []), sources(spark, "gone"))
    assert [r[11] for r in lake_bag(spark, root)] == ["kept"]


def test_slice_read_prunes_partitions(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1), row(D2, app="whatsapp")]), root)
    sliced = read_lake(spark, root, "2024-01-02", "2024-01-31", applications=["whatsapp"])
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert [r[6] for r in sliced.collect()] == ["whatsapp"]


def test_document_ids_are_distinct_and_stable(spark):
    rows = df(spark, [row(D1), row(D1), row(None, src="z")])
    first = sorted(tuple(r) for r in export_documents(rows).collect())
    again = sorted(tuple(r) for r in export_documents(rows).collect())
    assert first == again
    assert len({r[1] for r in first}) == 3
    assert {r[0] for r in first} == {"measurements-2024", "measurements-undated"}
    assert first[0][2].startswith('{"platform":"android","date":"2024-01-01"')


def test_quarantine_sets_bad_lines_aside_and_loads_the_rest(spark, tmp_dir):
    import json

    from blockscope.plans.loads import quarantine_and_load

    p = "s3a://archive-for-tests/raw/20240105/10/IR/signal/a.jsonl.gz"  # made-up object
    good = json.dumps({"measurement_start_time": "2024-01-05 10:00:00", "test_name": "signal", "probe_cc": "IR"})
    undated = json.dumps({"measurement_start_time": "2024-01-05T10:00:00Z", "test_name": "signal"})
    lines = spark.createDataFrame(
        [(p, 0, good), (p, 1, ""), (p, 2, "{broken"), (p, 3, "[1]"), (p, 4, undated)],
        "path string, line_no bigint, line string",
    )
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, src="raw/20240105/10/IR/signal/a.jsonl.gz")]), root)
    bad = quarantine_and_load(spark, lines, f"{tmp_dir}/quarantine", root)
    assert sorted((r["line_no"], r["reason"]) for r in bad.collect()) == [
        (1, "empty"), (2, "invalid_json"), (3, "not_object"), (4, "bad_time")
    ]
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == 4
    got = lake_bag(spark, root)
    assert [(r[1], r[3]) for r in got] == [(datetime.date(2024, 1, 5), "IR")]


def test_empty_partition_value_merges_into_the_null_partition(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1, country=None, src="other")]), root)
    merge_objects(spark, root, df(spark, [row(D1, country="", src="new")]), sources(spark, "new"))
    got = lake_bag(spark, root)
    assert sorted((r[3], r[11]) for r in got) == [(None, "new"), (None, "other")]


def test_merge_reads_only_touched_dates(spark, tmp_dir):
    from blockscope.sources.lake import _date_filter

    root = f"{tmp_dir}/lake"
    write_lake(df(spark, [row(D1), row(D2)]), root)
    plan = read_lake(spark, root).where(_date_filter([D2, None]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-02" in plan


def test_write_sized_caps_rows_per_file_and_keeps_rows(spark, tmp_dir):
    import glob

    import pyarrow.parquet as pq

    from blockscope.sources.lake import write_sized

    rows = [row(D1, app="a", src=f"s{i}") for i in range(95)] + [row(D2, app="b", src=f"t{i}") for i in range(7)]
    out = f"{tmp_dir}/sized"
    write_sized(df(spark, rows), out, ["application"], rows_per_file=10)
    files = glob.glob(f"{out}/application=*/*.parquet")
    counts = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert sum(counts) == 102 and max(counts) <= 10
    assert len([f for f in files if "application=a" in f]) >= 10


def test_bulk_ndjson_round_trip(spark, tmp_dir):
    import glob
    import json

    from blockscope.sources.index_sink import write_bulk_ndjson

    docs = export_documents(df(spark, [row(D1), row(D1), row(None, src="z")]))
    expected = sorted(tuple(r) for r in docs.collect())
    write_bulk_ndjson(docs, f"{tmp_dir}/bulk")
    lines = []
    for f in sorted(glob.glob(f"{tmp_dir}/bulk/part-*")):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    pairs = [(json.loads(a)["index"], b) for a, b in zip(lines[0::2], lines[1::2])]
    got = sorted((meta["_index"], meta["_id"], doc) for meta, doc in pairs)
    assert got == expected


def test_document_store_replaces_by_id(spark, tmp_dir):
    from blockscope.sources.index_sink import DocumentStore

    store = DocumentStore(spark, f"{tmp_dir}/index")
    docs = export_documents(df(spark, [row(D1), row(D2)]))
    store.write(docs, batch_id="a")
    store.write(docs, batch_id="b")  # a retried append
    store.write(docs, batch_id="a")  # a replayed batch
    assert sorted(tuple(r) for r in store.read().collect()) == sorted(tuple(r) for r in docs.collect())


def test_merge_order_and_batching_do_not_change_the_lake(spark, tmp_dir):
    base = [row(D1, src="a"), row(D2, src="b"), row(D1, country="TR", src="c")]
    batches = {
        "a": [row(D2, src="a"), row(D2, src="a")],
        "b": [],
        "c": [row(D1, country="TR", status="blocked", src="c"), row(D2, app="x", src="c")],
    }
    results = []
    for i, order in enumerate((["a", "b", "c"], ["c", "a", "b"], ["abc"])):
        root = f"{tmp_dir}/lake-{i}"
        write_lake(df(spark, base), root)
        for step in order:
            names = list(step)
            new = [r for n in names for r in batches[n]]
            merge_objects(spark, root, df(spark, new), sources(spark, *names))
        results.append(lake_bag(spark, root))
    assert results[0] == results[1] == results[2]
    assert sorted(r[11] for r in results[0]) == ["a", "a", "c", "c"]


def test_reindex_slice_reads_only_its_rows_and_keeps_ids(spark, tmp_dir):
    from blockscope.plans.loads import reindex_lake_slice
    from blockscope.sources.index_sink import DocumentStore

    root = f"{tmp_dir}/lake"
    y25 = datetime.date(2025, 3, 1)
    write_lake(df(spark, [row(y25, app="whatsapp"), row(y25, app="whatsapp"), row(y25, app="signal"),
                          row(D1, app="whatsapp"), row(None, app="whatsapp", src="u")]), root)
    store = DocumentStore(spark, f"{tmp_dir}/index")
    first = sorted(tuple(r) for r in reindex_lake_slice(spark, root, store).collect())
    again = sorted(tuple(r) for r in reindex_lake_slice(spark, root, store).collect())
    assert first == again and len(first) == 2 and len({r[1] for r in first}) == 2
    assert {r[0] for r in first} == {"measurements-2025"}
    assert sorted(tuple(r) for r in store.read().collect()) == first
