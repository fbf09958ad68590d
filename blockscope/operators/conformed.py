"""Raw measurements with one spelling per value, each counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions.jsontext import STRICT
from blockscope.functions.paths import relative_path, test_dir
from blockscope.schema import APPS, union_raw_schema
from blockscope.sources.archive import app_fields, json_objects, project_envelope


def clean_text(text: Column) -> Column:
    """Without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_date(text: Column) -> Column:
    """The real day that a text begins with, as year-month-day or day/month/year; NULL without one."""
    year_first = F.regexp_extract(text, r"^(\d{4}-\d{1,2}-\d{1,2})(?!\d)", 1)
    day_first = F.regexp_extract(text, r"^(\d{1,2}/\d{1,2}/\d{4})(?!\d)", 1)
    return F.coalesce(F.try_to_date(F.nullif(year_first, F.lit("")), "yyyy-M-d"), F.try_to_date(F.nullif(day_first, F.lit("")), "d/M/yyyy"))


def clean_network(text: Column) -> Column:
    """``AS`` and the number of an autonomous system, also from a bare number or other case."""
    number = F.nullif(F.regexp_extract(text, r"^(?i:as)?([0-9]+)$", 1), F.lit(""))
    return F.concat(F.lit("AS"), number)


def clean_country(text: Column) -> Column:
    """Two capital letters; NULL for anything else and for the unknown country ``ZZ``."""
    return F.nullif(F.when(text.rlike(r"\A[A-Za-z]{2}\z"), F.upper(text)), F.lit("ZZ"))


def clean_flag(text: Column) -> Column:
    """True for 'true' and '1', false for 'false' and '0', in any case; else NULL."""
    lower = F.lower(text)
    return F.when(lower.isin("true", "1"), True).when(lower.isin("false", "0"), False)


def conformed_measurements(lines: DataFrame) -> DataFrame:
    """One row per measurement of the four apps in valid raw lines.

    Of records that share a ``measurement_uid`` only the first counts, by path, line and place in its array.
    Records without one all count. The first is found by an aggregation that combines within tasks, so an id
    may repeat any number of times; records without an id are spread over all tasks.
    """
    raw = T.StructType([*union_raw_schema().fields, T.StructField("measurement_uid", T.StringType())])
    objects = json_objects(lines.where(test_dir("path").isin(list(APPS))))
    records = objects.withColumn("r", F.from_json("text", raw, STRICT)).withColumn("app", test_dir("path"))
    parsed = records.select(
        "path", "line_no", "position", "app", "r.measurement_start_time", "r.measurement_uid", *project_envelope(), *app_fields(F.col("app"))
    )
    text = {name: clean_text(F.col(name)) for name, kind in parsed.dtypes if kind == "string" and name not in ("path", "app")}
    rows = parsed.withColumns(text)
    row = F.struct(
        "platform",
        clean_date(F.col("measurement_start_time")).alias("date"),
        clean_network(F.col("autonomous_system_number")).alias("autonomous_system_number"),
        clean_country(F.col("country")).alias("country"),
        "telecommunication_company",
        "resolver_network",
        F.when(F.col("app") == "facebookmessenger", "facebook_messenger").otherwise(F.col("app")).alias("application"),
        F.lower("status").alias("status"),
        "failure",
        clean_flag(F.col("dns_blocking")).alias("dns_blocking"),
        clean_flag(F.col("tcp_blocking")).alias("tcp_blocking"),
        relative_path("path").alias("source_file"),
    )
    own = F.when(F.col("measurement_uid").isNull(), F.monotonically_increasing_id())
    first = rows.select("measurement_uid", own.alias("own"), F.struct("path", "line_no", "position").alias("place"), row.alias("row"))
    return first.groupBy("measurement_uid", "own").agg(F.min_by("row", "place").alias("row")).select("measurement_uid", "row.*")
