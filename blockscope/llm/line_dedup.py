"""Boilerplate lines by how many pages of a site carry them, and long passages that many pages share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.llm.staging import staged

MAX_SHARE = 0.2
MIN_PAGES = 3
PASSAGE_WORDS = 20


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _word_count(line: Column) -> Column:
    """Words between spaces; in scripts that use none, one word per ten characters."""
    return F.greatest(F.size(F.split(F.trim(line), r"\s+")), F.floor(F.length(F.trim(line)) / 10).cast("int"))


def carried_lines(pages: DataFrame, host: str, text: str = "text") -> DataFrame:
    """(site, page, line, words): hashes of the distinct lines of each distinct page, blank lines left out."""
    known = pages.where(F.col(text).isNotNull()).select(F.col(host).alias("site"), F.xxhash64(text).alias("page"), F.split(text, "\n").alias("lines"))
    lines = known.select("site", "page", F.explode(F.array_distinct("lines")).alias("line")).where("trim(line) <> ''")
    return lines.select("site", "page", _line_hash(F.col("line")).alias("line"), _word_count(F.col("line")).alias("words")).distinct()


def boilerplate_lines(carried: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, line) of the lines that more pages of their site carry than their length explains.

    A line of one word may stand on ``max_share`` of the pages, one of n words on ``max_share / n²`` of them:
    a short sentence recurs by chance, a long one hardly does. ``min_pages`` pages are needed in any case.
    """
    totals = carried.select("site", "page").distinct().groupBy(F.col("site").alias("host")).agg(F.count("*").alias("pages"))
    carriers = carried.groupBy("site", "line").agg(F.count("*").alias("carriers"), F.max("words").alias("words")).where(F.col("carriers") >= min_pages)
    compared = carriers.join(totals, F.col("site").eqNullSafe(F.col("host")))
    return compared.where(F.col("carriers") * F.col("words") * F.col("words") > max_share * F.col("pages")).select("site", "line")


def shared_passages(carried: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(line, keeper) of each line that ``min_pages`` pages of any sites carry; ``keeper`` is the page that keeps it."""
    once = carried.select("line", "page").distinct()
    return once.groupBy("line").agg(F.count("*").alias("carriers"), F.min("page").alias("keeper")).where(F.col("carriers") >= min_pages).drop("carriers")


def drop_boilerplate(
    pages: DataFrame, host: str, text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """``pages`` with boilerplate lines cut out of their texts, and otherwise unchanged.

    Lines of fewer than ``passage_words`` words go from every page of a site where they are boilerplate.
    Longer ones go from ``min_pages`` pages on, whatever their sites, but stay on one page, so no passage is
    lost from the corpus and one of several near copies stays whole. Exact copies of a page count as one
    page and are treated alike. Every row stays, also one whose text becomes empty. Null texts stay null;
    pages without a host form one site of their own.
    """
    carried = staged(carried_lines(pages, host, text))
    short, long = carried.where(F.col("words") < passage_words), carried.where(F.col("words") >= passage_words)
    common = boilerplate_lines(carried, max_share, min_pages).select(F.col("site").alias("host"), F.col("line").alias("common"))
    dropped = short.join(common, F.col("site").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common")), "left_semi").select("site", "page", "line")
    repeated = long.join(shared_passages(long, min_pages), "line").where("page <> keeper").select("site", "page", "line")
    cut = dropped.unionByName(repeated).groupBy("site", "page").agg(F.collect_list("line").alias("lines"))

    columns = {name: pages[f"`{name}`"] for name in pages.columns}
    joined = pages.join(cut, cut["site"].eqNullSafe(columns[host]) & (cut["page"] == F.xxhash64(columns[text])), "left")
    kept = F.filter(F.split(columns[text], "\n"), lambda line: ~F.array_contains(cut["lines"], _line_hash(line)))
    columns[text] = F.when(cut["lines"].isNull(), columns[text]).otherwise(F.array_join(kept, "\n")).alias(text)
    return joined.select(*columns.values())
