"""Server addresses that the whatsapp test tried to reach, which the lake does not hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockscope.functions.jsontext import STRICT
from blockscope.functions.measures import rate
from blockscope.functions.paths import test_dir
from blockscope.sources.archive import json_objects

#: Attempts keep their JSON types, so that the text "443" is not taken for a port.
ATTEMPTS_RECORD = "probe_cc string, test_keys struct<tcp_connect: variant>"


def _typed(attempt: str, path: str, json_type: str, cast: str) -> Column:
    """The value at ``path`` if it has the given JSON type, else NULL."""
    value = F.try_variant_get(F.col(attempt), path, "variant")
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(F.col(attempt), path, cast))


def connection_attempts(lines: DataFrame) -> DataFrame:
    """One row per attempt of the whatsapp test: country, ip, port, success and failure.

    An attempt without a text address, a whole port number and a true or false outcome is left out.
    """
    objects = json_objects(lines.where(test_dir("path") == "whatsapp"))
    record = objects.select(F.from_json("text", ATTEMPTS_RECORD, STRICT).alias("r"))
    tried = F.try_variant_get("r.test_keys.tcp_connect", "$", "array<variant>")
    attempts = record.select(F.col("r.probe_cc").alias("country"), F.explode(tried).alias("attempt"))
    return attempts.select(
        "country",
        _typed("attempt", "$.ip", "STRING", "string").alias("ip"),
        _typed("attempt", "$.port", "BIGINT", "bigint").alias("port"),
        _typed("attempt", "$.status.success", "BOOLEAN", "boolean").alias("success"),
        _typed("attempt", "$.status.failure", "STRING", "string").alias("failure"),
    ).where("ip is not null and port is not null and success is not null")


def blocked_endpoints_by_country(lines: DataFrame) -> DataFrame:
    """Per country and address with a failed attempt: how often it failed there, elsewhere, and mostly why.

    Attempts are counted per failure text first, so later steps see a few rows per country and address.
    """
    failure = F.when(~F.col("success"), F.col("failure")).alias("failure")
    by_failure = connection_attempts(lines).groupBy("country", "ip", "port", failure).agg(
        F.count("*").alias("n"), F.count_if(~F.col("success")).alias("failed")
    )
    commonest = F.min(F.when(F.col("failure").isNotNull(), F.struct(-F.col("failed"), "failure")))
    counted = by_failure.groupBy("country", "ip", "port").agg(
        F.sum("n").alias("n_attempts"), F.sum("failed").alias("n_failed"), commonest["failure"].alias("main_failure")
    )
    everywhere = Window.partitionBy("ip", "port")
    others = {name: F.sum(name).over(everywhere) - F.col(name) for name in ("n_attempts", "n_failed")}
    compared = counted.withColumn("rate_elsewhere", rate(others["n_failed"], others["n_attempts"])).where("n_failed > 0")
    return compared.select("country", "ip", "port", "n_attempts", "n_failed", rate("n_failed", "n_attempts").alias("failure_rate"), "rate_elsewhere", "main_failure")
