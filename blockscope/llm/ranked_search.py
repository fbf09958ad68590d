"""The best documents for each of many word queries, found without scoring every match.

Documents are indexed in segments, runs of documents with a list of places and counts for every
queried term. A query meets a segment in two ways. Its short lists are merged term by term into
summed accumulators. These then act as one more list with a known maximum beside the long lists,
which are taken together, document by document: a list whose terms cannot lift a document into
the results any more is not read but only looked up for the documents still in question, and a
segment whose maxima stay below the worst result so far is skipped.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockscope.llm import words
from blockscope.llm.staging import staged
from blockscope.llm.words import word_lists

# Executors may not have this package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(words)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents of one segment.
SEGMENT = 4_096
#: A list is long if it names more than one in so many documents of its segment.
LONG = 16
#: Queries answered in one pass over the documents.
QUERIES_AT_ONCE = 10_000

SEGMENTS = "doc_ids array<long>, lengths array<long>, terms array<int>, sizes array<int>, places array<int>, counts array<int>"
ARROW_SEGMENTS = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
    ("sizes", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
])


def _segment(doc_ids: list[int], lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
    """One row: documents by ascending id, then the lists of all terms, one after another."""
    order = np.argsort(doc_ids, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    terms = np.concatenate(found)
    postings = terms * SEGMENT + np.repeat(place, [len(own) for own in found])
    postings, counts = np.unique(postings, return_counts=True)
    terms, sizes = np.unique(postings // SEGMENT, return_counts=True)
    columns = [np.array(doc_ids, np.int64)[order], np.array(lengths, np.int64)[order], terms, sizes, postings % SEGMENT, counts]
    return pa.RecordBatch.from_arrays(
        [pa.array([column], field.type) for column, field in zip(columns, ARROW_SEGMENTS)], schema=ARROW_SEGMENTS
    )


def index_segments(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Segments of all documents with at least one word; ``vocabulary`` numbers the terms that get lists."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, found = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n, terms = 0, []
                for part in word_lists(text.as_py()):
                    n += len(part)
                    terms += [term for term in map(vocabulary.get, part) if term is not None]
                if n:
                    doc_ids.append(doc_id)
                    lengths.append(n)
                    found.append(np.array(terms, np.int64))
                if len(doc_ids) == SEGMENT:
                    yield _segment(doc_ids, lengths, found)
                    doc_ids, lengths, found = [], [], []
        if doc_ids:
            yield _segment(doc_ids, lengths, found)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(segments, SEGMENTS)


class _Best:
    """The ``k`` best documents of one query so far; ``least`` is the score of the last of them."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.doc_ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.concatenate([self.doc_ids, doc_ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _search(places: list[np.ndarray], scores: list[np.ndarray], maxima: np.ndarray, doc_ids: np.ndarray, best: _Best) -> None:
    """Adds a segment's documents to the best of one query, given its terms' lists there."""
    long = [len(own) * LONG > len(doc_ids) for own in places]
    totals = np.zeros(len(doc_ids), np.int64)
    for own, points, is_long in zip(places, scores, long):
        if not is_long:
            totals[own] += points
    least = best.least
    if np.count_nonzero(totals) >= best.k:
        least = max(least, int(np.partition(totals, -best.k)[-best.k]))
    # From the largest maximum down: once the rest cannot reach the results alone, a document has
    # to be among those found so far, and the rest is only looked up.
    order = sorted((k for k, is_long in enumerate(long) if is_long), key=lambda k: -maxima[k])
    rest = int(sum(maxima[k] for k in order))
    while order and rest >= least:
        k = order.pop(0)
        totals[places[k]] += scores[k]
        rest -= int(maxima[k])
    open_places = np.flatnonzero(totals)
    reached = totals[open_places]
    for k in order:
        near = reached + rest >= least
        open_places, reached = open_places[near], reached[near]
        at = np.minimum(np.searchsorted(places[k], open_places), len(places[k]) - 1)
        reached = reached + np.where(places[k][at] == open_places, scores[k][at], 0)
        rest -= int(maxima[k])
    good = reached >= least
    best.add(doc_ids[open_places[good]], reached[good])


def search_segments(segments: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents that each task's segments hold for each query: query, doc_id, score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, terms, sizes, places, counts = (column[row].values.to_numpy() for column in batch.columns)
                if not len(terms):
                    continue
                damping = 10 + 90 * lengths * n_docs // n_words
                counts = counts.astype(np.int64)
                points = np.repeat(weights[terms], sizes) * (1_000_000_000 * counts // (1_000 * counts + 8 * damping[places]))
                ends = np.cumsum(sizes)
                starts = ends - sizes
                maxima = np.maximum.reduceat(points, starts)
                listed = np.full(len(weights), -1)
                listed[terms] = np.arange(len(terms))
                for query, found in zip(queries, best):
                    lists = listed[query]
                    lists = lists[lists >= 0]
                    if maxima[lists].sum() >= found.least:
                        spans = [slice(starts[k], ends[k]) for k in lists]
                        _search([places[s] for s in spans], [points[s] for s in spans], maxima[lists], doc_ids, found)
        sizes = [len(found.doc_ids) for found in best]
        columns = [
            np.repeat(np.arange(len(best)), sizes),
            np.concatenate([np.empty(0, np.int64), *(found.doc_ids for found in best)]),
            np.concatenate([np.empty(0, np.int64), *(found.scores for found in best)]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["query", "doc_id", "score"])

    return segments.mapInArrow(search, "query long, doc_id long, score long")


def _block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``rank_documents`` for items few enough to be sent to every task."""
    vocabulary: dict[bytes, int] = {}
    queries: dict[int | None, set[int]] = {}
    for item_id, text in items.collect():
        terms = queries.setdefault(item_id, set())
        for part in word_lists(text):
            terms.update(vocabulary.setdefault(bytes(word), len(vocabulary)) for word in part)
    segments = staged(index_segments(docs, vocabulary))
    n_docs, n_words = segments.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    lists = segments.select(F.explode(F.arrays_zip("terms", "sizes")).alias("of")).groupBy("of.terms").agg(F.sum("of.sizes"))
    for term, n in lists.collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    asked = [np.array(sorted(terms), np.int64) for terms in queries.values()]
    found = search_segments(segments, asked, weights, n_docs or 0, n_words or 1, k)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame(list(enumerate(queries)), "query long, item_id long")
    return found.withColumn("rank", place).where(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item's text best: item_id, rank (from 1), doc_id, score.

    A term weighs more the fewer documents hold it; its repeats in one document count less and less,
    the more so the longer the document is. Only scores above 0 are returned, equal ones by the
    smaller doc_id. All words of all documents count, each word of an item once.

    Null and wordless texts match nothing. Documents without an id take no part, and rows repeated
    under one id are documents of their own. Items repeated under one id, also a null one, are one
    item with all their words. Other columns are not read.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    blocks = max(1, -(-items.count() // QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    results = [_block(docs, items.where(block == number), k) for number in range(blocks)]
    everything = results[0]
    for more in results[1:]:
        everything = everything.unionByName(more)
    return everything
