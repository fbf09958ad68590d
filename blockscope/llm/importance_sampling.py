"""Choosing documents like a target set by importance resampling.

Two generative models of hashed word n-grams are counted, one over the target documents and one over
all. The log ratio of their likelihoods weighs each document, and Gumbel noise on top of it makes
the documents with the largest sums a sample drawn by those weights without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.llm.staging import staged

#: Hash buckets that stand for unigrams and bigrams; also the size of both models.
BUCKETS = 10_000
#: Words hashed at a time, so that memory does not follow the longest text.
CHUNK = 500_000
#: Target documents, chosen by a hash of their id, that the target model is counted from. The model of
#: all documents has no such bound.
TARGET_DOCUMENTS = 100_000
#: Rows among which the last places of the sample are settled by sorting.
SETTLED_BY_SORT = 10_000


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of a text's words and word pairs."""
    words = text.lower().split()
    for first in range(0, len(words), CHUNK):
        hashes = np.array([xxhash.xxh32_intdigest(word) for word in words[first : first + CHUNK + 1]], dtype=np.int64)
        yield hashes[:CHUNK] % BUCKETS
        yield (hashes[:-1] * 31 + hashes[1:]) % BUCKETS


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, target in zip(batch["text"], batch["target"]):
            for buckets in _buckets(text.as_py() or ""):
                counts = np.bincount(buckets, minlength=BUCKETS)
                totals[0] += counts
                if target.as_py():
                    totals[1] += counts
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(range(BUCKETS), pa.int32()), "raw": totals[0], "target": totals[1]})


def learn_log_ratios(docs: DataFrame, target: Column) -> np.ndarray:
    """Per bucket, the log of its share in the target documents over its share in all documents."""
    marked = docs.select("text", F.coalesce(target, F.lit(False)).alias("target"))
    counts = marked.mapInArrow(_count_batches, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    totals = np.zeros((2, BUCKETS))
    for bucket, raw, wanted in counts.collect():
        totals[:, bucket] = raw, wanted
    smoothed = np.log(totals + 1) - np.log(totals.sum(axis=1, keepdims=True) + BUCKETS)
    return smoothed[1] - smoothed[0]


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log likelihood ratio of a text under the target model and the model of all; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        return pa.array((float(sum(ratios[buckets].sum() for buckets in _buckets(text.as_py() or ""))) for text in texts), pa.float64())

    return weight(text)


def largest(rows: DataFrame, column: str, count: int, tie: str) -> DataFrame:
    """The ``count`` rows with the largest values; equal values go by the smaller ``tie``.

    Histograms narrow down where the last of them lies, so only the rows around it are sorted.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if count <= 0 or low is None:
        return rows.limit(0)
    value, left = F.col(column), count
    while True:
        width = (high - low) / 1_000
        slots = F.least(F.floor((value - low) / width), F.lit(999)) if width else F.lit(0)
        bins = rows.where(value.between(low, high)).groupBy(slots.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for _, size, low, high in bins.orderBy(F.desc("slot")).collect():
            if size >= left:
                break
            left -= size
        else:
            return rows.where(value.isNotNull())
        if size <= SETTLED_BY_SORT or low == high:
            last = rows.where(value.between(low, high)).orderBy(value.desc(), tie).limit(left)
            return rows.where(value > high).unionByName(last)


def sample_like_target(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draws ``share`` of the documents by their likeness to those in ``target_ids`` (column doc_id).

    One row per drawn document: doc_id, log_weight and key (log_weight plus Gumbel noise). The noise
    is a function of doc_id and ``seed``, so a draw can be repeated. Null texts count as empty.
    About ``TARGET_DOCUMENTS`` target documents at most shape the target model, so their ids fit every
    executor and no text is shuffled. Documents without an id cannot be drawn. Without target documents all weights are near 0
    and the draw is nearly uniform.
    """
    wanted = target_ids.select("doc_id").where("doc_id is not null").distinct()
    share_counted = min(1.0, TARGET_DOCUMENTS / max(1, wanted.count()))
    counted = wanted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < int(share_counted * 1_000_000_000)).withColumn("target", F.lit(True))
    ratios = learn_log_ratios(docs.select("doc_id", "text").join(F.broadcast(counted), "doc_id", "left"), F.col("target"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = docs.where("doc_id is not null").select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
    keyed = staged(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    return largest(keyed, "key", round(share * keyed.count()), "doc_id")
