"""Fluency of documents under a bigram model of the whole corpus, with stupid backoff.

The count tables of words and word pairs are as large as the corpus makes them, so they never leave
the executors: the pairs of all documents are dealt out by hash, counted where they meet, scored
there and summed per document. Only the counts of common words are known to every task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BACKOFF = 0.4
#: Number of most frequent words whose counts every task knows.
COMMON_WORDS = 250_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 100_000
#: Common words have ids of so many bits from 1; any other word is its hash, a negative number.
ID_BITS = 18
END, START = (1 << ID_BITS) - 2, (1 << ID_BITS) - 1
#: Bits of a rare word's hash that tell it from the other neighbours of one rare word.
NEIGHBOUR_BITS = 39
#: Who counts a pair: a place of its own if both words are common, or else that of a rare word.
BOTH_COMMON, RARE_FIRST, RARE_SECOND = range(3)
ROLE_BITS = 2
#: Odd multiplier that keeps (first, second) apart when both are mixed into one number.
MIXER = np.int64(-7046029254386353131)

PAIR = T.StructType([T.StructField("place", T.LongType()), T.StructField("other", T.LongType()), T.StructField("n", T.IntegerType())])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, in parts; rows without a word have the number of all words."""
    counts: Counter[str | None] = Counter()

    def part() -> pa.RecordBatch:
        counts[None] = counts.total()
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            counts.update((text.as_py() or "").lower().split())
            if len(counts) >= COUNTED_AT_ONCE:
                yield part()
                counts.clear()
    yield part()


def _first_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.slice(0, size)
        size -= min(size, batch.num_rows)


def learn_vocabulary(docs: DataFrame, common: int = COMMON_WORDS) -> tuple[dict[str, int], list[int], int]:
    """Ids from 1 for the common words, their counts in the same order, and the count of all words.

    Words are dealt out by hash, and each partition names its most frequent ones. The count of all
    words is never less than that of one, so it comes first in its partition.
    """
    share = 1 + common // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = docs.select("text").mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    leading = counts.sortWithinPartitions(F.desc("n"), F.asc_nulls_first("word")).mapInArrow(lambda batches: _first_rows(batches, share), counts.schema)
    found = {row.word: row.n for row in leading.collect()}
    total = found.pop(None, 0)
    words = sorted(found, key=lambda word: (-found[word], word))[:common]
    return {word: place for place, word in enumerate(words, 1)}, [found[word] for word in words], total


def _hashed(word: str) -> int:
    return ~(xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) >> 1)


def _placed(text: str | None, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place, other word and count of each distinct pair of a text, as ``word_pairs`` has them."""
    ids = np.array([START, *(words.get(word) or _hashed(word) for word in (text or "").lower().split()), END], dtype=np.int64)
    _, at, n = np.unique(ids[:-1] * MIXER + ids[1:], return_index=True, return_counts=True)
    first, second = ids[at], ids[at + 1]
    common, rare_first, rare_second = (first > 0) & (second > 0) & (second != END), first < 0, second < 0
    own = (first[common] << ID_BITS | second[common]) << ROLE_BITS | BOTH_COMMON
    by_first, by_second = (rare[which] >> ROLE_BITS << ROLE_BITS | role for rare, which, role in ((first, rare_first, RARE_FIRST), (second, rare_second, RARE_SECOND)))
    others = np.concatenate([second[rare_first], first[rare_second]])
    neighbours = np.where(others < 0, others & (1 << NEIGHBOUR_BITS) - 1 | 1 << NEIGHBOUR_BITS, others)
    return (
        np.concatenate([own, by_first, by_second]),
        np.concatenate([np.zeros_like(own), neighbours]),
        np.concatenate([n[common], n[rare_first], n[rare_second]]),
    )


def word_pairs(text: Column, words: dict[str, int]) -> Column:
    """Distinct pairs of neighbouring words and their counts, each under the place that counts it.

    The first word is paired with the start. A pair goes to the place of each rare word in it, so
    that all pairs with that word meet there; ``other`` is the other word, and 0 for two common
    ones. A rare last word is paired with the end, as it counts too.
    """

    @F.arrow_udf(returnType=T.ArrayType(PAIR))
    def pairs(texts: pa.Array) -> pa.Array:
        found = [_placed(text.as_py(), words) for text in texts]
        columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found)] or [np.empty(0, np.int64)] * 3
        rows = pa.StructArray.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32))], names=["place", "other", "n"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(own[0]) for own in found)]), pa.int32()), rows)

    return pairs(text)


def score_fluency(docs: DataFrame, common: int = COMMON_WORDS) -> DataFrame:
    """One row per doc_id: doc_id, words and score, the mean log10 of stupid-backoff scores per word.

    A pair that other documents also have scores its count there over the first word's count; any
    other pair scores 0.4 times the second word's share of the corpus. A document's own pairs do not
    speak for it. Null and empty texts have 0 words and a null score. Rows that share a doc_id, or
    have none, are scored as one document.

    Every word and pair of the corpus is counted; ``common`` only says how many words' counts
    every task knows. A pair of two rare words is at two places: the first word's scores it if other
    documents have it, the second word's if not. Every document sends a pair once to a place, however
    often it has it. So no pair has more rows there than there are documents.
    """
    words, counts, total = learn_vocabulary(docs, common)
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame([*enumerate(counts, 1), (START, docs.count())], "id long, times long"))
    pairs = docs.select("doc_id", F.explode_outer(word_pairs(F.col("text"), words)).alias("of")).select("doc_id", "of.*")
    role = F.col("place").bitwiseAND(F.lit((1 << ROLE_BITS) - 1))
    whole_place = Window.partitionBy("place").orderBy("other").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = (
        pairs.withColumn("at_place", F.sum("n").over(whole_place))
        .withColumn("elsewhere", F.sum("n").over(Window.partitionBy("place", "other")) - F.col("n"))
        .where(~F.col("other").eqNullSafe(F.lit(END)))
        .withColumn("role", role)
        .withColumn("first", F.when(F.col("role") == BOTH_COMMON, F.shiftright("place", ID_BITS + ROLE_BITS)).when(F.col("role") == RARE_SECOND, F.col("other")))
        .withColumn("second", F.when(F.col("role") == BOTH_COMMON, F.shiftright("place", ROLE_BITS).bitwiseAND(F.lit(START))).when(F.col("role") == RARE_FIRST, F.col("other")))
        .join(known.select(F.col("id").alias("first"), F.col("times").alias("first_known")), "first", "left")
        .join(known.select(F.col("id").alias("second"), F.col("times").alias("second_known")), "second", "left")
    )
    first_times = F.when(F.col("role") == RARE_FIRST, F.col("at_place")).otherwise(F.col("first_known"))
    second_times = F.when(F.col("role") == RARE_SECOND, F.col("at_place")).otherwise(F.col("second_known"))
    score = F.log10(F.when(F.col("elsewhere") > 0, F.col("elsewhere") / first_times).otherwise(BACKOFF * second_times / max(total, 1)))
    return (
        counted.groupBy("doc_id")
        .agg(F.coalesce(F.sum(F.when(second_times.isNotNull(), F.col("n"))), F.lit(0)).alias("words"), F.sum(F.col("n") * score).alias("total"))
        .select("doc_id", "words", F.try_divide("total", "words").alias("score"))
    )
