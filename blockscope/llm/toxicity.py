"""Toxicity of documents by a weighted lexicon of word stems.

The stems and their weights are learned from labelled documents. An Aho-Corasick automaton finds
them in one pass over each folded text, so the cost of a text does not depend on the size of the
lexicon. The summed weight, on its own and relative to the text's length, gives the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.llm.staging import staged

#: Letters of other scripts that look like Latin ones, and digits written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t",
    "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
}
FOLDED = str.maketrans(LOOKALIKES)
#: Signs that stand for a letter between letters, but end a sentence or name a price elsewhere.
SIGNS = str.maketrans({"!": "i", "@": "a", "$": "s"})
SIGNS_IN_WORD = re.compile(r"(?<=[^\W_])[!@$]+(?=[^\W_])")
#: Accents that follow their letter, soft hyphens and characters without width.
UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 11)


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights, phrases in which stems do not count, and the weights of the final score."""

    stems: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    intercept: float = 0.0
    per_sum: float = 0.0
    per_length: float = 0.0


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs replaced by the Latin letters they stand for.

    Full-width and mathematical letters become plain ones; accents and invisible characters go.
    """
    if not text.isascii():
        text = UNSEEN.sub("", unicodedata.normalize("NFKD", text).lower())
    return SIGNS_IN_WORD.sub(lambda signs: signs[0].translate(SIGNS), text.lower()).translate(FOLDED)


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float | None], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, weight in entries:
        automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _hits(text: str, entries: tuple[tuple[str, float | None], ...]) -> dict[int, float]:
    """Start of each word that begins with a stem, and its highest weight; without excepted ones."""
    hits: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for last, (length, weight) in _automaton(entries).iter(text):
        start = last - length + 1
        if start and text[start - 1].isalpha():
            continue
        if weight is not None:
            hits[start] = max(weight, hits.get(start, weight))
        elif not text[last + 1 : last + 2].isalpha():
            excepted.append((start, last))
    for start, last in excepted:
        for position in range(start, last + 1):
            hits.pop(position, None)
    return hits


def _entries(stems: dict[str, float], exceptions: frozenset[str]) -> tuple[tuple[str, float | None], ...]:
    return tuple(sorted(stems.items())) + tuple((phrase, None) for phrase in sorted(exceptions))


def lexicon_weight(text: Column, stems: dict[str, float], exceptions: frozenset[str] = frozenset()) -> Column:
    """Summed weight of the words of a text that begin with a stem; 0 for null and empty texts.

    A word counts once, with its heaviest stem, and not at all inside an exception phrase.
    """
    entries = _entries(stems, exceptions)
    if not stems:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        return pa.array((sum(_hits(fold(text.as_py() or ""), entries).values()) for text in texts), pa.float64())

    return weight(text)


def _count_by_label(batches: Iterator[pa.RecordBatch], terms_of) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic.as_py()].update(terms_of(fold(text.as_py() or "")))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]},
            schema=pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]),
        )


def _document_counts(rows: DataFrame, terms_of) -> DataFrame:
    """In how many toxic and clean documents each term occurs."""
    return (
        rows.mapInArrow(lambda batches: _count_by_label(batches, terms_of), "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _stems_of(text: str) -> set[str]:
    return {word[:length] for word in set(WORD.findall(text)) for length in STEM_LENGTHS if len(word) >= length}


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    min_documents: int = 6,
    min_lift: float = 2.0,
    max_stems: int = 2_000,
) -> ToxicityModel:
    """Learns stems, exception phrases and score weights from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows with nulls are left out). About ``max_rows`` of
    them, chosen by a hash of the id, are read and stored once; this bounds the fit whatever the corpus holds.
    A stem needs ``min_documents`` toxic documents and a log-odds weight of ``min_lift``; the
    ``max_stems`` with the most evidence are kept. A phrase of two words that begins with a stem
    is an exception if it occurs in ``min_documents`` clean documents and in no toxic one.
    Without labels of both kinds every text scores the share of toxic labels, or 0 without any.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    sizes = dict(rows.groupBy("toxic").count().collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(intercept=30.0 if toxic else -30.0)

    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    stems = dict(
        _document_counts(rows, _stems_of)
        .where(F.col("toxic") >= min_documents)
        .select("term", lift.alias("lift"), "toxic")
        .where(F.col("lift") >= min_lift)
        .orderBy(F.desc(F.col("lift") * F.col("toxic")), "term")
        .limit(max_stems)
        .select("term", "lift")
        .collect()
    )
    entries = _entries(stems, frozenset())

    def phrases_of(text: str) -> set[str]:
        found = (re.compile(r"[^\W\d_]+ [^\W\d_]+").match(text, start) for start in _hits(text, entries)) if stems else ()
        return {phrase[0] for phrase in found if phrase}

    benign = _document_counts(rows, phrases_of).where((F.col("toxic") == 0) & (F.col("clean") >= min_documents))
    exceptions = frozenset(row.term for row in benign.orderBy(F.desc("clean"), "term").limit(max_stems).collect())

    summed, relative = _features(F.col("weight"), F.col("chars"))
    weighed = rows.select("toxic", lexicon_weight(F.col("text"), stems, exceptions).alias("weight"), F.char_length("text").alias("chars"))
    points = weighed.select(F.col("toxic").cast("double").alias("label"), summed.alias("summed"), relative.alias("relative"))
    points = VectorAssembler(inputCols=["summed", "relative"], outputCol="features").transform(points)
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(points)
    return ToxicityModel(stems, exceptions, fitted.intercept, *map(float, fitted.coefficients))


def _features(weight: Column, chars: Column) -> tuple[Column, Column]:
    """The lexicon weight on its own, and per thousand characters; both damped."""
    return F.log1p(weight), F.log1p(weight * 1000 / F.greatest(F.coalesce(chars, F.lit(0)), F.lit(100)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Likelihood from 0 to 1 that a text is toxic; null and empty texts score like texts without a hit."""
    summed, relative = _features(lexicon_weight(text, model.stems, model.exceptions), F.char_length(text))
    return 1 / (1 + F.exp(-(model.intercept + model.per_sum * summed + model.per_length * relative)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    The model is learned from labels that are not held out. Only texts are inputs of a score, so repeated
    rows all stay and score alike.
    """
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose toxicity score is 0.5 or more; repeated rows stay or go together."""
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)
