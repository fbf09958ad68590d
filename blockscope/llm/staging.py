"""Cutting lineage in the folder that driver and executors share."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors can all reach.

    It comes from ``spark.checkpoint.dir``. Where that is unset a session on one machine takes a
    temporary folder; a cluster gets an error, because its executors could not read each other's disks.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    Only narrow tables (ids, hashes, scores) and samples of bounded size are staged, never all texts.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
