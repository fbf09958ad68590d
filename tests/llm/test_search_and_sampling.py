"""Ranked search, sampling by a target and MinHash against plain Python. All texts here are made up."""

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blockscope.llm import ranked_search, target_sampling
from blockscope.llm.minhash import fingerprint, likeness
from blockscope.llm.ranked_search import rank_documents
from blockscope.llm.target_sampling import key_at, sample_by_target
from blockscope.llm.words import word_lists

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up_texts(n, seed=3):
    """Texts with a few very common words, many rare ones, copies, and odd characters between words."""
    draw = random.Random(seed)
    words = ["the", "of", "Är", "naïve", "x1", "東京"] + [f"w{k}" for k in range(300)]
    weights = [200, 120, 60, 30, 20, 10] + [300 / (k + 3) for k in range(300)]
    texts = ["".join(word + draw.choice([" ", " ", ", ", " ", "_", "\n"]) for word in draw.choices(words, weights, k=draw.randint(1, 120))) for _ in range(n)]
    return texts + [texts[0]] * 15 + [None, "", " .,;", "THE the The", "the " * 5000]


def ranked(texts, questions, k=10):
    counts = {doc_id: Counter(words_of(text)) for doc_id, text in enumerate(texts)}
    lengths = {doc_id: sum(own.values()) for doc_id, own in counts.items()}
    n_docs, n_words = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holding = Counter(word for own in counts.values() for word in own)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) for w in holding}
    rows = []
    for item_id, question in questions:
        scores = []
        for doc_id, own in counts.items():
            damping = 10 + 90 * lengths[doc_id] * n_docs // n_words
            score = sum(weight[w] * (10**9 * own[w] // (1000 * own[w] + 8 * damping)) for w in set(words_of(question)) if w in own)
            scores += [(-score, doc_id)] if score > 0 else []
        rows += [(item_id, rank, doc_id, -cost) for rank, (cost, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("segment, long", [(4096, 16), (64, 16), (64, 3), (64, 10**9)])
def test_search_returns_the_best_of_all_documents(spark, docs_of, monkeypatch, segment, long):
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    monkeypatch.setattr(ranked_search, "LONG", long)
    texts = made_up_texts(400)
    questions = [(k, text) for k, text in enumerate(made_up_texts(25, seed=9)[:25])] + [(90, "the w7 w250"), (91, "unheard"), (92, None), (93, ""), (94, "THE")]
    items = spark.createDataFrame(questions, "item_id long, text string")
    found = rank_documents(docs_of(texts).repartition(3), items)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(texts, questions))


def test_search_in_odd_tables(spark, docs_of, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    docs = docs_of(["red fox", "red hen", "blue whale"])
    items = spark.createDataFrame([(1, "red"), (1, "fox"), (None, "whale"), (3, "hen"), (4, "hen")], "item_id long, text string")
    found = {(row.item_id, row.rank, row.doc_id) for row in rank_documents(docs, items).collect()}
    assert found == {(1, 1, 0), (1, 2, 1), (None, 1, 2), (3, 1, 1), (4, 1, 1)}
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
    twice = docs.unionByName(docs).unionByName(docs.select(F.lit(None).cast("long").alias("doc_id"), "text", "source"))
    extra = twice.withColumns({"score": F.lit("x"), "rank": F.lit(0), "query": F.lit(None), "terms": F.lit(1)})
    assert {(row.rank, row.doc_id) for row in rank_documents(extra, items.where("item_id = 3")).collect()} == {(1, 1), (2, 1)}


def sampled(texts, target, percent, least_words, seed=42):
    def buckets(text):
        words = words_of(text)
        runs = [" ".join(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1)]
        return [zlib.crc32(run.encode()) % 10_000 for run in runs]

    own = [buckets(text) for text in texts]
    raw, wanted = Counter(b for found in own for b in found), Counter(b for text in target for b in buckets(text))
    s, t = sum(raw.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for doc_id, found in enumerate(own):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((raw[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-rows[k][2], k) for k, text in enumerate(texts) if len(words_of(text)) >= least_words)
    for rank, (_, doc_id) in enumerate(able[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return [(doc_id, *row) for doc_id, row in rows.items()]


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_sample_follows_weights_and_noise(spark, docs_of, percent):
    texts = made_up_texts(300)
    target = docs_of(made_up_texts(30, seed=5)[:30])
    found = sample_by_target(docs_of(texts).repartition(5), target, percent)
    wanted = sampled(texts, [row.text for row in target.collect()], percent, 20)
    assert sorted(map(tuple, found.collect())) == wanted


def test_sample_from_odd_tables(spark, docs_of):
    docs = docs_of(made_up_texts(60))
    assert sample_by_target(docs.limit(0), docs).count() == 0
    assert sample_by_target(docs, docs.limit(0)).where("rank is not null").count() > 0
    nobody = docs.select(F.lit(None).cast("long").alias("doc_id"), "text", "source")
    many = docs.unionByName(docs).unionByName(nobody).withColumns({"rank": F.lit("x"), "score": F.lit(1), "of": F.lit(None)})
    rows = sample_by_target(many, docs, 50).collect()
    ranks = sorted(row.rank for row in rows if row.rank is not None)
    assert len(rows) == 3 * docs.count() and ranks == list(range(1, len(ranks) + 1))
    assert all(row.rank is None and row.score is None for row in rows if row.doc_id is None)


def test_every_place_is_found_by_medians(spark):
    draw = random.Random(1)
    keys = [(draw.randint(-5, 5), draw.randint(0, 30)) for _ in range(200)] + [(3, 3)] * 80
    table = spark.createDataFrame(keys, "cost long, doc_id long").repartition(7).cache()
    for place in (1, 2, 57, 140, 279, 280):
        assert key_at(table, place) == sorted(keys)[place - 1]


def test_fingerprints_estimate_shared_shingles(spark, docs_of):
    draw = random.Random(2)
    pairs = []
    for n in (1, 3, 5, 8, 40, 300, 3000):
        for kept in (0, 0.3, 0.6, 0.9, 1):
            one = [f"w{draw.randint(0, 10**9)}" for _ in range(n)]
            pairs.append((" ".join(one), " ".join(one[: round(kept * n)] + [f"v{draw.randint(0, 10**9)}" for _ in range(n - round(kept * n))])))
    pairs += [(None, ""), ("", " .,"), ("A b, c", "a B c!"), (None, "some words that say more than nothing")]

    def shingles(text):
        words = words_of(text)
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    table = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k long, one string, other string")
    table = table.withColumns({"a": fingerprint(F.col("one")), "b": fingerprint(F.col("other"))}).withColumn("near", likeness(F.col("a"), F.col("b")))
    for row in table.collect():
        ones, others = shingles(row.one), shingles(row.other)
        expected = len(ones & others) / len(ones | others) if ones | others else 1.0
        assert len(row.a) == 256
        assert row.near == expected if expected == 1 else abs(row.near - expected) < 0.1
    assert table.select(likeness(F.lit(None).cast("binary"), F.col("a")).alias("x")).where("x is not null").isEmpty()


def test_long_texts_are_read_in_parts():
    text = ("Some words_and 12 more, naïvely cut. " * 50).encode()
    whole = [word for part in word_lists(text) for word in part]
    assert whole == [word.encode() for word in words_of(text.decode())]
    assert [word for part in word_lists(text, size=7) for word in part] == whole
    buckets = [b for _, part in target_sampling._features(text) for b in part.tolist()]
    assert len(buckets) == 3 * len(whole) - 3
