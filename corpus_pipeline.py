"""From raw documents to packed training sequences.

Stages run in order; each gets what the one before kept. All but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockscope.llm.decontamination import drop_contaminated
from blockscope.llm.line_dedup import drop_boilerplate
from blockscope.llm.packing import pack_documents
from blockscope.llm.simhash import keep_one_of_each
from blockscope.llm.staging import shared_folder
from blockscope.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without lines that too many documents of their source carry."""
    cleaned = drop_boilerplate(docs, host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else cleaned


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder.

    Each stage's result is written as Parquet under the session's checkpoint folder and read again,
    so a lost executor never repeats an earlier stage. It is deleted once the next stage is written; the
    last one stays, as the returned table reads it.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place, before = f"{shared_folder(spark)}/corpus-{uuid4()}", None
    for name, stage in STAGES:
        written = f"{place}/{name}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
        if before:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        before = written
    return docs
