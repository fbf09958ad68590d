"""Benchmark questions in training documents, also with other numbers, names and units.

Whole numbers such as "1,050", runs of capitalised names and units become typed placeholders, so that a value
may change its number of words. Short windows of the resulting templates are joined by hash; where one matches,
question and text are laid over each other and compared word by word. Where words were inserted or left out,
neighbouring places of the text together make up the question.

What the placeholders stood for must map consistently: if a question's "3" became "7" in one place, it has to be "7"
wherever the question says "3". Only a text that repeats all plain words of a question needs no such proof.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.llm.staging import staged

#: Words of a window. Texts and questions have one at every word, so any shared run of so many is found.
WINDOW = 5
#: Plain words that text and question must share, so that placeholders never match alone. They may
#: lie further apart than a window, which needs only one of them.
MIN_PLAIN = 3
MIN_COVERAGE = 0.5
#: Largest number of rows, at about 50 bytes each, that is sent to every executor.
BROADCAST_ROWS = 500_000

#: A number with its separators, a run of capitalised words, or another word, which may be all in capitals.
#: Groups repeat possessively ("*+"): with a plain "*", Java's matcher calls itself once per repeat, and a
#: run of thousands of names overflows the stack.
_NAME = r"\p{Lu}(?!\p{Lu})[\p{L}\p{M}\p{N}]*"
TOKEN = rf"([0-9]+(?:[.,][0-9]+)*+[\p{{L}}\p{{M}}\p{{N}}]*|{_NAME}(?: +{_NAME})*+|[\p{{L}}\p{{M}}\p{{N}}]+)"
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "ounce", "ounces", "pound",
    "pounds", "ton", "tons", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro",
    "euros", "percent", "degree", "degrees",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Numbers, runs of names and other words; punctuation and spacing do not count. Null texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1))


def placeholder(word: Column) -> Column:
    """The type of a number, name or unit, or the word itself if it is a plain one.

    A word in capitals only is a plain one in small letters. Digits sort before capitals and these
    before small letters, so most words need one comparison.
    """
    small = F.lower(word)
    return (
        F.when(word < ":", NUMBER)
        .when(((word < "[") | (word >= "{")) & (small != word), F.when(~word.rlike(r"^\p{Lu}{2}"), NAME).when(small.isin(*UNITS), UNIT).otherwise(small))
        .when(word.isin(*UNITS), UNIT)
        .otherwise(word)
    )


def _window_at(template: Column, start: Column) -> Column:
    return F.xxhash64(*(F.get(template, start + k) for k in range(WINDOW)))


def _windows(template: Column) -> Column:
    """Hashes of the whole windows that start at each word."""
    last = F.size(template) - WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda start: _window_at(template, start)))


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, which are cheap to count, marked for broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_id, asked (words) and template of each distinct template; the smallest item_id stands for it.

    Each question also counts in small letters, where names are plain words, to meet copies in one case only.
    """
    questions = benchmark.select("item_id", F.explode(F.array("text", F.lower("text"))).alias("text"))
    return (
        questions.select("item_id", words(F.col("text")).alias("asked"))
        .groupBy(F.transform("asked", placeholder).alias("template"))
        .agg(F.min(F.struct("item_id", "asked")).alias("item"))
        .select(F.xxhash64("template").alias("item_key"), "template", "item.*")
    )


def _in_runs(same: Column) -> Column:
    """Those matching words that stand in a run of at least three."""
    places = F.transform(same, lambda word: word["place"])

    def held(word: Column, *steps: int) -> Column:
        return F.array_contains(places, word["place"] + steps[0]) & F.array_contains(places, word["place"] + steps[1])

    return F.filter(same, lambda word: held(word, -2, -1) | held(word, -1, 1) | held(word, 1, 2))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per distinct text and benchmark question in it: text_key, item_id, coverage, changed.

    ``text_key`` is ``xxhash64`` of the text. ``coverage`` is the share of the question's words that
    the text repeats in place, placeholders by type; rows under ``min_coverage`` are left out. So are
    those whose numbers, names and units do not map consistently, unless all plain words match. ``changed``
    tells whether a number, name or unit differs from the question's. Questions that differ in nothing else count as one,
    under the smallest item_id. Questions shorter than a window or with fewer than
    ``MIN_PLAIN`` plain words match nothing, nor do null texts. Repeated rows change nothing.
    """
    items = _benchmark_items(benchmark)
    starts = items.select("item_key", "template", F.posexplode(_windows(F.col("template"))).alias("item_pos", "window"))
    has_plain = F.exists(F.slice("template", F.col("item_pos") + 1, WINDOW), lambda word: ~word.startswith("<"))
    windows = _small(staged(starts.where(has_plain).select("item_key", "item_pos", "window")))

    text_windows = _let(F.transform(words(F.col("text")), placeholder), _windows)
    found = staged(
        docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(text_windows).alias("nth", "window"))
        .join(windows, "window")
        .select("text_key", "item_key", (F.col("nth") - F.col("item_pos")).alias("shift"))
        .distinct()
    )
    texts = (
        docs.select(F.xxhash64("text").alias("text_key"), "text")
        .join(_small(found.select("text_key").distinct()), "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", words(F.col("text")).alias("words"))
    )
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    overlaid = F.arrays_zip(
        F.slice(F.sequence(F.lit(1), F.size("template")), skipped + 1, F.size("template")).alias("place"),
        F.slice("template", skipped + 1, F.size("template")).alias("kind"),
        F.slice("asked", skipped + 1, F.size("template")).alias("asked"),
        F.slice("words", F.col("shift") + skipped + 1, F.size("template") - skipped).alias("found"),
    )
    same = F.filter(overlaid, lambda word: word["kind"] == placeholder(word["found"]))
    # Shifts that differ by less than the question's length fall into a common group.
    group = F.floor(F.col("shift") / F.size("template"))
    pairs = (
        found.join(texts, "text_key")
        .join(items, "item_key")
        .select("text_key", "item_key", F.explode(F.array(group, group + 1)).alias("group"), "item_id", "template", same.alias("same"))
        .groupBy("text_key", "item_key", "group")
        .agg(F.first("item_id").alias("item_id"), F.first("template").alias("template"), F.sort_array(F.collect_list(F.struct(-F.size("same"), "same"))).alias("shifts"))
        .select("text_key", "item_id", "template", F.col("shifts")[0]["same"].alias("best"), F.transform("shifts", lambda one: _in_runs(one["same"])).alias("runs"))
    )
    elsewhere = F.filter(F.flatten("runs"), lambda word: ~F.exists("best", lambda known: known["place"] == word["place"]))
    pairs = pairs.select("text_key", "item_id", "template", F.concat("best", elsewhere).alias("same"))
    slots = F.array_distinct(F.transform(F.filter("same", lambda word: word["kind"].startswith("<")), lambda word: F.struct(word["kind"].alias("kind"), word["asked"].alias("asked"), word["found"].alias("found"))))
    plain = F.size(F.array_distinct(F.transform(F.filter("same", lambda word: ~word["kind"].startswith("<")), lambda word: word["place"])))
    coverage = F.size(F.array_distinct(F.transform("same", lambda word: word["place"]))) / F.size("template")
    all_plain = F.size(F.filter("template", lambda word: ~word.startswith("<")))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda slot: F.struct(slot["kind"], slot["asked"]))))
    return (
        pairs.select("text_key", "item_id", coverage.alias("coverage"), slots.alias("slots"), plain.alias("plain"), all_plain.alias("all_plain"))
        .where((F.col("coverage") >= min_coverage) & (F.col("plain") >= MIN_PLAIN) & (consistent | (F.col("plain") == F.col("all_plain"))))
        .withColumn("changed", F.exists("slots", lambda slot: slot["asked"] != slot["found"]))
        .groupBy("text_key", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.min("changed").alias("changed"))
    )


def find_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark question in it: doc_id, item_id, coverage, changed.

    Repeated rows of ``docs`` give repeated rows.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(_small(staged(contaminated_texts(docs, benchmark, min_coverage))), "text_key").drop("text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark question; repeated rows share their fate."""
    found = _small(staged(contaminated_texts(docs, benchmark, min_coverage).select("text_key").distinct()))
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")
