"""The operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.decontamination import find_contaminated
from blockscope.llm.importance_sampling import sample_like_target
from blockscope.llm.line_dedup import drop_boilerplate
from blockscope.llm.lm_scoring import score_fluency
from blockscope.llm.packing import pack_documents
from blockscope.llm.personal_data import find_personal_data
from blockscope.llm.ranked_search import rank_documents
from blockscope.llm.secret_scan import find_secrets
from blockscope.llm.simhash import near_duplicates
from blockscope.llm.target_sampling import sample_by_target
from blockscope.llm.toxicity import score_toxicity
from blockscope.llm.vector_search import nearest_vectors

#: Share of the corpus that importance resampling draws.
SAMPLED_SHARE = 0.8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with weak ones where their parts stand together."""
    return find_secrets(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark questions, also with other numbers, names and units."""
    return find_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that too many documents of their source carry."""
    return drop_boilerplate(_table(spark, folder, "documents"), host="source").select("doc_id", "source", "text")


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How fluent every document is under a bigram model of all documents."""
    return score_fluency(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def sampled_like_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents that resembles those labelled as good."""
    return sample_like_target(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"), SAMPLED_SHARE)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, as learned from the labels that are not held out."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark question best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def sampled_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with ranks for the twentieth drawn by their likeness to the benchmark."""
    return sample_by_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
