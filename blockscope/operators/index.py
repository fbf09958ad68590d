"""Search-index documents: export, statistics and audits against the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.documents import (
    DEFAULT_INDEX_PREFIX,
    UNDATED,
    assign_doc_ids,
    with_documents,
)


def export_documents(rows: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX, keep_source: bool = False) -> DataFrame:
    """One document per measurement row: ``index``, ``doc_id``, ``doc``.

    The index is routed by the row's own year (``<prefix>-undated`` without a
    date); ids are stable and distinct (see ``assign_doc_ids``).
    ``keep_source`` adds ``source_file``, by which an index can replace an object's documents.
    """
    return assign_doc_ids(with_documents(rows, prefix).select("index", "source_file", "doc"), keep_source=keep_source)


def index_stats(docs: DataFrame) -> DataFrame:
    """Documents and UTF-8 bytes of JSON per index."""
    return docs.groupBy("index").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.octet_length("doc")).cast("bigint").alias("doc_bytes"),
    )


def _counts(docs: DataFrame, name: str) -> DataFrame:
    # Documents are compared by exact text through their SHA-256, which keeps
    # whole documents out of the shuffle.
    return docs.select("index", F.sha2(F.col("doc"), 256).alias("_h")).groupBy("index", "_h").agg(
        F.count(F.lit(1)).alias(name)
    )


def lake_index_reconcile(lake: DataFrame, docs: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    """Per index: documents the lake implies, documents held, missing and extra."""
    lake_docs = with_documents(lake, prefix).select("index", "doc")
    both = _counts(lake_docs, "l").join(_counts(docs, "i"), ["index", "_h"], "full")
    l_ = F.coalesce(F.col("l"), F.lit(0))
    i_ = F.coalesce(F.col("i"), F.lit(0))
    return both.groupBy("index").agg(
        F.sum(l_).cast("bigint").alias("n_lake"),
        F.sum(i_).cast("bigint").alias("n_index"),
        F.sum(F.greatest(l_ - i_, F.lit(0))).cast("bigint").alias("n_missing"),
        F.sum(F.greatest(i_ - l_, F.lit(0))).cast("bigint").alias("n_extra"),
    )


def index_duplicate_docs(docs: DataFrame) -> DataFrame:
    """Per index: groups of identical id-less documents and their surplus copies."""
    groups = _counts(docs.where(F.col("doc_id").isNull()), "_n").where(F.col("_n") >= 2)
    return groups.groupBy("index").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("n_surplus"),
    )


def misrouted_index_docs(docs: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    """Documents whose index does not match the year of their own date."""
    date = F.get_json_object(F.col("doc"), "$.date")
    expected = F.concat(F.lit(prefix + "-"), F.coalesce(F.substring(date, 1, 4), F.lit(UNDATED)))
    tagged = docs.withColumn("expected_index", expected)
    return (
        tagged.where(F.col("index") != F.col("expected_index"))
        .groupBy("index", "expected_index")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def index_differences(lake: DataFrame, docs: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX) -> DataFrame:
    """What has to change so that the index holds exactly the lake's documents.

    One row per (``index``, ``doc``) of which the lake gives another number of copies than the index
    holds: ``action`` is 'add' or 'remove' and ``copies`` how many. Ids play no part.
    """
    wanted = with_documents(lake, prefix).select("index", "doc", F.lit(1).alias("one"))
    present = docs.select("index", "doc", F.lit(-1).alias("one"))
    surplus = wanted.unionByName(present).groupBy("index", "doc").agg(F.sum("one").alias("n")).where("n <> 0")
    return surplus.select("index", "doc", F.when(F.col("n") > 0, "add").otherwise("remove").alias("action"), F.abs("n").alias("copies"))


def _sorted(docs: DataFrame) -> DataFrame:
    """``docs`` marked for joins that sort both sides.

    Stored documents take little space, as they resemble each other, so by the size of its files a table of millions
    may look small enough to be sent to the driver and every executor. In memory it is not.
    """
    return docs.hint("merge")


#: Documents of one text that a single task puts in order.
NUMBERED_TOGETHER = 10_000


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ``place``, the number of a document (from 1) among those of the same index and text.

    A text that very many documents share is numbered in parts of bounded size, whose offsets come
    from their counts.
    """
    text = ["index", "doc"]
    parts = docs.groupBy(*text).agg(F.ceil(F.count("*") / NUMBERED_TOGETHER).alias("parts"))
    split = docs.join(_sorted(parts), text).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    sizes = split.groupBy(*text, "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*text).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*text, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(*text, "part").orderBy("doc_id"))
    return split.withColumn("within", within).join(_sorted(offsets), [*text, "part"]).select(*text, "doc_id", (F.col("offset") + F.col("within")).alias("place"))


def index_changes(lake: DataFrame, docs: DataFrame, prefix: str = DEFAULT_INDEX_PREFIX) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents that carry out ``index_differences``.

    Returns three tables: documents to add (``index``, ``doc_id``, ``doc``), documents to delete by id (the
    same columns), and documents to delete by content (``index``, ``doc``, ``copies``). Added documents have the stable
    ids of ``export_documents``, which no kept document holds. Documents that already have such an id stay.
    Among the others, those without an id go first. Rows repeated under one id cannot be told apart by it,
    so only the first counts as having one.
    """
    text = ["index", "doc"]
    rows = docs.groupBy(*text, "doc_id").agg(F.count("*").alias("n"))
    loose = rows.select(*text, (F.col("n") - F.col("doc_id").isNotNull().cast("int")).alias("n")).groupBy(*text).agg(F.sum("n").alias("loose"))
    named = rows.where("doc_id is not null").select("index", "doc_id", "doc")
    wanted = export_documents(lake, prefix)
    changes = index_differences(lake, docs, prefix).join(_sorted(loose), text, "left").withColumn("loose", F.coalesce("loose", F.lit(0)))

    def first(candidates: DataFrame, others: DataFrame, action: str, copies: Column) -> DataFrame:
        limits = changes.where(F.col("action") == action).select(*text, copies.alias("limit")).where("limit > 0")
        free = candidates.join(_sorted(limits), text, "left_semi").join(_sorted(others), ["index", "doc_id", "doc"], "left_anti")
        return _numbered(free).join(_sorted(limits), text).where("place <= limit").select("index", "doc_id", "doc")

    added = first(wanted, named, "add", F.col("copies"))
    removed = first(named, wanted, "remove", F.col("copies") - F.col("loose"))
    by_content = changes.where("action = 'remove' and loose > 0").select(*text, F.least("copies", "loose").alias("copies"))
    return added, removed, by_content


def after_changes(docs: DataFrame, added: DataFrame, removed: DataFrame, by_content: DataFrame) -> DataFrame:
    """The index (``index``, ``doc_id``, ``doc``) once the given changes are applied to ``docs``."""
    text = ["index", "doc"]
    rows = docs.groupBy(*text, "doc_id").agg(F.count("*").alias("n"))
    named = rows.where("doc_id is not null").select("index", "doc_id", "doc").join(_sorted(removed), ["index", "doc_id", "doc"], "left_anti")
    loose = rows.select(*text, (F.col("n") - F.col("doc_id").isNotNull().cast("int")).alias("n")).groupBy(*text).agg(F.sum("n").alias("n"))
    left = loose.join(_sorted(by_content), text, "left").withColumn("n", F.col("n") - F.coalesce("copies", F.lit(0))).where("n > 0")
    kept = left.select("index", F.lit(None).cast("string").alias("doc_id"), "doc", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("one"))
    return named.unionByName(kept.drop("one")).unionByName(added)
