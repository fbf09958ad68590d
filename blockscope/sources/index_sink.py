"""Sinks for search-index documents (``index``, ``doc_id``, ``doc``).

* ``DocumentStore`` -- a folder of Parquet batches with index semantics:
  writing a document whose id exists replaces it, so replays and reruns
  never duplicate. Each batch is written under its own batch id, and
  rewriting a batch id replaces it, which makes a replayed micro-batch
  harmless.
* ``BulkFeed`` -- what each load changes in a search engine's index, as bulk-API bodies.
* ``write_bulk_ndjson`` -- the bulk-API body (action line + source line per
  document) as text files, for any loader that speaks the bulk API.
* ``write_elasticsearch`` -- the Elasticsearch Spark connector, when its
  package is on the classpath; ``doc_id`` becomes the document ``_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.operators.index import export_documents
from blockscope.schema import MEASUREMENT_COLUMNS
from blockscope.sources.lake import rows_of_objects

DOC_COLUMNS = ["index", "doc_id", "doc"]


class DocumentStore:
    """Documents keyed by id, kept as Parquet batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, docs: DataFrame, batch_id: str | None = None, replaced: DataFrame | None = None) -> str:
        """Write ``docs`` as one batch (a fresh id unless given); returns the id.

        ``replaced`` (column ``source_file``) names objects whose earlier documents this batch
        replaces, also those that no new document overwrites. It needs ``docs`` with ``source_file``.
        """
        bid = batch_id or uuid.uuid4().hex
        source = F.col("source_file") if "source_file" in docs.columns else F.lit(None).cast("string").alias("source_file")
        rows = docs.select(*DOC_COLUMNS, source)
        if replaced is not None:
            rows = rows.unionByName(replaced.select(F.col("source_file").alias("replaces")).distinct(), allowMissingColumns=True)
        rows.write.mode("overwrite").option("compression", "snappy").parquet(f"{self.root}/batch={bid}")
        return bid

    def read(self) -> DataFrame:
        """The current documents: for each id, the copy from the newest batch, unless its object was replaced since."""
        schema = "index string, doc_id string, doc string, source_file string, replaces string, batch string"
        try:
            raw = self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e):
                return self.spark.createDataFrame([], "index string, doc_id string, doc string")
            raise
        timed = raw.withColumn("_time", F.col("_metadata.file_modification_time"))
        written = timed.groupBy("batch").agg(F.max("_time").alias("_time"))
        stamped = raw.join(written, "batch").withColumn("_written", F.struct("_time", "batch"))
        since = stamped.where("replaces is not null").groupBy("replaces").agg(F.max("_written").alias("_since"))
        docs = stamped.where("replaces is null").drop("replaces").join(since, F.col("source_file") == F.col("replaces"), "left")
        current = docs.where(F.col("_since").isNull() | (F.col("_written") >= F.col("_since")))
        latest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.col("_written").desc()))
        return current.withColumn("_r", latest).where(F.col("_r") == 1).select(*DOC_COLUMNS)


def bulk_lines(docs: DataFrame) -> DataFrame:
    """One text value per document: its bulk action line and source line."""
    action = F.to_json(
        F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    )
    return docs.select(F.concat(action, F.lit("\n"), F.col("doc")).alias("value"))


def delete_lines(docs: DataFrame) -> DataFrame:
    """One text value per document (``index``, ``doc_id``): the bulk action that deletes it."""
    action = F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("delete"))
    return docs.select(F.to_json(action).alias("value"))


def delete_by_query_lines(docs: DataFrame) -> DataFrame:
    """One delete-by-query request per row of ``index``, ``doc`` and ``copies``, as JSON text.

    It removes that many documents with exactly the fields of ``doc``, whatever their ids. The
    fields are matched as exact terms, so text fields need a keyword mapping.
    """
    fields = F.from_json("doc", "map<string,string>")
    same = F.transform(F.map_entries(fields), lambda entry: F.struct(F.create_map(entry["key"], entry["value"]).alias("term")))
    absent = F.array_except(F.array(*map(F.lit, MEASUREMENT_COLUMNS)), F.map_keys(fields))
    without = F.transform(absent, lambda name: F.struct(F.struct(name.alias("field")).alias("exists")))
    query = F.struct(F.struct(same.alias("filter"), without.alias("must_not")).alias("bool"))
    return docs.select(F.to_json(F.struct("index", F.col("copies").alias("max_docs"), query.alias("query"))).alias("value"))


class BulkFeed:
    """The changes of each load as bulk-API bodies for a search engine, one folder of text files per load.

    Document ids follow from the lake's rows, so the documents that a load replaces are found in
    the lake, which still holds the objects' earlier rows when the feed is written. Repeating a load
    repeats its actions, and an engine that takes them twice ends in the same state.
    """

    def __init__(self, spark: SparkSession, root: str, lake_root: str):
        self.spark, self.root, self.lake_root = spark, root.rstrip("/"), lake_root

    def write(self, docs: DataFrame, batch_id: str | None = None, replaced: DataFrame | None = None) -> str:
        """Write one load's actions: deletions of outdated documents, then the new ones; returns the folder."""
        body = bulk_lines(docs)
        if replaced is not None:
            outdated = export_documents(rows_of_objects(self.spark, self.lake_root, replaced))
            gone = outdated.join(docs.select("index", "doc_id"), ["index", "doc_id"], "left_anti")
            body = delete_lines(gone).unionByName(body)
        folder = f"{self.root}/{batch_id or uuid.uuid4().hex}"
        body.write.mode("overwrite").text(folder)
        return folder


def write_bulk_ndjson(docs: DataFrame, path: str) -> None:
    """Write the bulk-API body for ``docs`` as text files under ``path``."""
    bulk_lines(docs).write.mode("overwrite").text(path)


def write_elasticsearch(docs: DataFrame, nodes: str, port: int = 9200, wan_only: bool = True) -> None:
    """Append documents through the Elasticsearch connector, routed by ``index``.

    Documents are written under ``doc_id``, so a retried append overwrites
    instead of duplicating. Needs the connector package on the classpath.
    """
    from blockscope.schema import LAKE_SCHEMA

    fields = F.from_json("doc", LAKE_SCHEMA, {"dateFormat": "yyyy-MM-dd"})
    rows = docs.select(fields.alias("d"), "index", "doc_id").select(
        *[F.col("d." + c).alias(c) for c in MEASUREMENT_COLUMNS], "index", "doc_id"
    )
    (
        rows.write.format("org.elasticsearch.spark.sql")
        .option("es.nodes", nodes)
        .option("es.port", str(port))
        .option("es.nodes.wan.only", str(wan_only).lower())
        .option("es.resource", "{index}")
        .option("es.mapping.id", "doc_id")
        .option("es.mapping.exclude", "index,doc_id")
        .mode("append")
        .save()
    )
