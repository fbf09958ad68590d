"""Vector search against all pairs, and the pipeline stage by stage. All rows here are made up."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blockscope.llm import vector_search
from blockscope.llm.vector_search import learn_index, nearest_vectors


def hits_of(found):
    hits = {}
    for row in found.orderBy("query_id", "rank").collect():
        hits.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    return hits


def made_up_vectors(kind):
    """12,000 vectors of 32 numbers, of one length, of very uneven lengths, or in clusters."""
    draw = np.random.default_rng(1)
    values = draw.normal(size=(12_000, 32))
    if kind == "even":
        return values / np.linalg.norm(values, axis=1)[:, None]
    if kind == "uneven":
        return values * np.exp(draw.normal(size=(12_000, 1)))
    return draw.normal(size=(200, 32))[draw.integers(0, 200, 12_000)] + 0.2 * values


@pytest.mark.parametrize("kind", ["even", "uneven", "clustered"])
def test_nine_tenths_of_the_nearest_are_found(spark, tmp_path, kind):
    values = made_up_vectors(kind)
    pq.write_table(pa.table({"vec_id": np.arange(len(values)), "embedding": list(values)}), f"{tmp_path}/vectors.parquet")
    hits = hits_of(nearest_vectors(spark.read.parquet(f"{tmp_path}/vectors.parquet"), F.col("vec_id") % 50 == 0))
    recall = []
    for query in range(0, len(values), 50):
        scores = values @ values[query]
        scores[query] = -np.inf
        ranks, ids, found = zip(*hits[query])
        assert ranks == tuple(range(1, 21)) and np.allclose(found, scores[list(ids)])
        assert list(zip(found, ids)) == sorted(zip(found, ids), key=lambda hit: (-hit[0], hit[1]))
        recall.append(len(set(ids) & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(recall) >= 0.9


def test_clustered_vectors_need_few_cells():
    assert learn_index(made_up_vectors("clustered"), 20)[1] < 0.1


def test_a_cell_with_most_vectors_is_spread_over_shelves(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHELF", 50)
    values = [[1.0, 2.0, 0.0, 1.0]] * 300 + np.random.default_rng(3).normal(size=(60, 4)).tolist() + [None, [0.0] * 4, [float("nan")] * 4, [1.0, None] * 2, [1.0]]
    table = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    twice = table.unionByName(table.where("vec_id = 0")).withColumn("shelf", F.lit("x"))
    hits = hits_of(nearest_vectors(twice, F.col("vec_id").isin(0, 361, 362, 363, 364), k=5))
    assert list(hits) == [0] and len(hits[0]) == 5


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [(r.rank, r.vec_id) for r in nearest_vectors(vectors, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() < kept.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_leak_stage_reads_long_runs_of_names(spark, tmp_path):
    question = "how many red apples remain in the basket"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(0, "Ann Bob " * 20_000), (1, "Ann Bob " * 20_000 + question)], "doc_id long, text string")
    assert [row.doc_id for row in corpus_pipeline.without_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [0]
