"""Drawing documents that resemble a target distribution.

A word n-gram that is commoner in the target texts than in the corpus gains a document points, a
rarer one costs some. Gains are kept in one array over hash buckets, so scoring is a lookup. Noise
on top of the scores turns the highest ones into a random sample that favours likely documents.

The last place of the sample is found without sorting the corpus: every partition reports the median
of its remaining keys, the median of these medians, weighted by how many keys remain, splits all
keys, and the side without the last place is discarded. That is at least a quarter each time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.llm import words
from blockscope.llm.staging import staged
from blockscope.llm.words import word_lists

# Executors may not have this package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(words)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000
#: Share of the eligible documents to draw, and the words that make a document eligible.
PERCENT, LEAST_WORDS = 5, 20

Key = tuple[int, int]


def _features(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of words and the buckets of all runs of one to three words, a part of the text at a time."""
    before: list[bytes] = []
    for found in word_lists(text):
        every = before + found
        spaced = [b" " + word for word in every]
        ones = list(map(crc32, every))
        twos = list(map(crc32, spaced[1:], ones))
        threes = list(map(crc32, spaced[2:], twos))
        # Runs that end among the words carried over were counted with them.
        known = len(before)
        new = ones[known:] + twos[max(known - 1, 0) :] + threes[max(known - 2, 0) :]
        yield len(found), np.array(new, np.int64) % BUCKETS
        before = every[-2:]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            for _, buckets in _features(text.as_py()):
                totals += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(totals[used], pa.int64())})


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all ``texts`` (column text) fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_counted, "bucket int, n long")
    counts = [0] * BUCKETS
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def learn_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in ``target`` over that in ``docs``, rounded down."""
    raw, wanted = bucket_counts(docs), bucket_counts(target)
    raw_size, wanted_size = sum(raw) + BUCKETS, sum(wanted) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * raw_size / ((s + 1) * wanted_size))) for s, t in zip(raw, wanted)], np.int64)


def weighed(text: Column, gains: np.ndarray) -> Column:
    """Struct of a text's n_words, n_features (its runs of one to three words) and weight (their summed gains)."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for place, text in enumerate(texts):
            for n_words, buckets in _features(text.as_py()):
                rows[:, place] += n_words, len(buckets), gains[buckets].sum()
        return pa.StructArray.from_arrays([pa.array(row) for row in rows], ["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on the document's id and the seed alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _split(keys: DataFrame, pivot: Key | None) -> list[tuple[int, int, int, int]]:
    """Per partition and side of the pivot (-1 before, 0 equal, 1 after): side, number of keys and their median."""

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate([np.empty(0, np.int64), *parts]) for parts in zip(*([c.to_numpy() for c in b.columns] for b in batches))]
        rows = []
        if columns:
            cost, doc_id = columns
            side = np.ones(len(cost), np.int64)
            if pivot:
                side = np.where(cost == pivot[0], np.sign(doc_id - pivot[1]), np.sign(cost - pivot[0]))
            for which in np.unique(side):
                own = np.flatnonzero(side == which)
                middle = own[np.lexsort((doc_id[own], cost[own]))[(len(own) - 1) // 2]]
                rows.append([which, len(own), cost[middle], doc_id[middle]])
        table = np.array(rows, np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in table.T], ["side", "size", "cost", "doc_id"])

    return [tuple(row) for row in keys.mapInArrow(medians, "side long, size long, cost long, doc_id long").collect()]


def key_at(keys: DataFrame, place: int) -> Key:
    """The ``place``-th smallest (cost, doc_id), from 1, of a table that is cheap to read again.

    Each step sends one median per partition and side to the driver and leaves at most three quarters
    of the keys.
    """
    cost, doc_id = keys.columns
    left, remaining = keys, _split(keys, None)
    while True:
        remaining.sort(key=lambda row: row[2:])
        half, passed = sum(row[1] for row in remaining) / 2, 0
        for _, size, *pivot in remaining:
            passed += size
            if passed >= half:
                break
        sides = _split(left, tuple(pivot))
        before, equal = (sum(row[1] for row in sides if row[0] == side) for side in (-1, 0))
        smaller = (F.col(cost) < pivot[0]) | ((F.col(cost) == pivot[0]) & (F.col(doc_id) < pivot[1]))
        larger = (F.col(cost) > pivot[0]) | ((F.col(cost) == pivot[0]) & (F.col(doc_id) > pivot[1]))
        if place <= before:
            left, remaining = left.where(smaller), [row for row in sides if row[0] == -1]
        elif place <= before + equal:
            return tuple(pivot)
        else:
            place -= before + equal
            left, remaining = left.where(larger), [row for row in sides if row[0] == 1]


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in a global order, from 1, as column ``rank``; no task sees all rows."""
    ordered = staged(rows.orderBy(*order)).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    offsets, total = [], 0
    for number, size in sorted(ordered.groupBy(part.alias("part")).count().collect()):
        offsets.append((number, total))
        total += size
    starts = rows.sparkSession.createDataFrame(offsets, "_part long, _start long")
    placed = ordered.join(F.broadcast(starts), part == F.col("_part"))
    return placed.withColumn("rank", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_at", "_part", "_start")


def sample_by_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, by their likeness to ``target``.

    One row per row of ``docs``: doc_id, n_features, weight, score (weight plus noise) and rank, which
    numbers the drawn rows from the highest score down and is null for all others. Equal scores go by
    the smaller doc_id. Both models count every feature of ``docs`` and of ``target`` (column text).

    Null and wordless texts have no features and weight 0. Rows without a doc_id count for the models,
    have no score and are never drawn. Repeated rows are drawn one by one. Other columns are not read.
    """
    gains = learn_gains(docs, target)
    score = F.col("of.weight") + noise(F.col("doc_id"), seed)
    eligible = F.col("doc_id").isNotNull() & (F.col("of.n_words") >= least_words)
    rows = docs.select(F.col("doc_id").cast("long"), weighed(F.col("text"), gains).alias("of"))
    rows = staged(rows.select("doc_id", "of.n_features", "of.weight", score.alias("score"), eligible.alias("eligible")))
    drawn = percent * rows.where("eligible").count() // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return rows.select(*shown, F.lit(None).cast("long").alias("rank"))
    cost, doc_id = key_at(rows.where("eligible").select((-F.col("score")).alias("cost"), "doc_id"), drawn)
    within = F.col("eligible") & ((F.col("score") > -cost) | ((F.col("score") == -cost) & (F.col("doc_id") <= doc_id)))
    # Copies of the last drawn row may reach beyond the sample.
    winners = _numbered(rows.where(within).select(*shown), F.desc("score"), F.col("doc_id"))
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.unionByName(rows.where(~within).select(*shown, F.lit(None).cast("long").alias("rank")))
