"""Websites in the web-connectivity test, which the lake does not hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.functions.jsontext import STRICT
from blockscope.functions.measures import rate
from blockscope.functions.paths import test_dir
from blockscope.sources.archive import json_objects

WEB_TEST = "webconnectivity"
#: ``blocking`` keeps its JSON type: false says that nothing blocks, a text names what does.
WEB_RECORD = "input string, probe_cc string, test_keys struct<blocking: variant>"


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user and port; NULL if there is none."""
    authority = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]*$", "")), F.lit(""))


def blocked_websites_by_country(lines: DataFrame) -> DataFrame:
    """Per country and host with at least one blocked measurement: counts, rate and the methods seen.

    Only measurements with a verdict count: ``blocking`` is a text that names a method, or false.
    """
    objects = json_objects(lines.where(test_dir("path") == WEB_TEST))
    record = objects.select(F.from_json("text", WEB_RECORD, STRICT).alias("r"))
    blocking = F.col("r.test_keys.blocking")
    kind = F.schema_of_variant(blocking)
    method = F.when(kind == "STRING", F.nullif(F.try_variant_get(blocking, "$", "string"), F.lit("")))
    free = (kind == "BOOLEAN") & ~F.try_variant_get(blocking, "$", "boolean")
    verdicts = record.select(F.col("r.probe_cc").alias("country"), host(F.col("r.input")).alias("host"), method.alias("method"), free.alias("free"))
    counted = verdicts.where("host is not null and (method is not null or free)").groupBy("country", "host")
    found = counted.agg(F.count("*").alias("n_measured"), F.count("method").alias("n_blocked"), F.array_sort(F.collect_set("method")).alias("methods"))
    return found.where("n_blocked > 0").select("country", "host", "n_measured", "n_blocked", rate("n_blocked", "n_measured").alias("blocking_rate"), "methods")
