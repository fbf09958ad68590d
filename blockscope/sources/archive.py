"""The raw archive: gzipped JSON-lines objects, one measurement per line.

All readers here return *raw lines*: a DataFrame with ``path`` (full object
URI), ``line_no`` (0-based line number in the object) and ``line`` (the text).
``normalize_lines`` turns raw lines into measurement rows. The archive can be
held as a table of lines (``LineTable``) or as objects in a file system
(``ObjectStore``); both give the same raw lines, so every job runs on either.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockscope.functions import salvage
from blockscope.functions.dates import measurement_date
from blockscope.functions.jsontext import STRICT, first_character, is_blank, is_valid_json
from blockscope.functions.paths import archive_day_text, relative_path, test_dir
from blockscope.schema import APPS, LAKE_COLUMNS, union_raw_schema
from blockscope.sources import objectio

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


# Executors may not have this package installed: the modules whose functions
# run inside tasks travel with the task, by value.
cloudpickle.register_pickle_by_value(salvage)
cloudpickle.register_pickle_by_value(objectio)

_salvage = F.pandas_udf(salvage.salvage_series, T.StringType())


_BAD = "_unparsed"


def parse_records(lines: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """Parse raw lines into records of the union raw schema, column ``r``.

    Blank lines give nothing, a line holding an array gives one record per
    element, and any other line gives one record. A broken line keeps the
    values read completely before the first error, NULL elsewhere. Leaves
    are read as text (true -> 'true', 1 -> '1'), keys match case-sensitively
    and undeclared fields are ignored.

    A well-formed object, nearly every line, is parsed once. The parser's
    corrupt-record column flags the rest (arrays, scalars, broken text, a
    non-object where an object is declared), which take the careful path:
    validity is decided JVM-side and only broken lines reach the Python
    salvage helper. Other lines are passed to it as NULL, which Arrow sends as
    a validity bit, so the parse stays one pass over the input.
    """
    schema = union_raw_schema()
    flagged = T.StructType(schema.fields + [T.StructField(_BAD, T.StringType())])
    first = F.from_json(F.col("line"), flagged, STRICT | {"columnNameOfCorruptRecord": _BAD})
    plain = F.struct(*[F.col("_first." + f.name).alias(f.name) for f in schema.fields])
    odd = F.col("_first." + _BAD).isNotNull()
    broken = odd & ~is_valid_json("line")
    salvaged = _salvage(F.when(broken, F.col("line")))
    # A valid array gives one record per element; an element that is not an
    # object gives an all-NULL record.
    elements = F.from_json(F.col("line"), T.ArrayType(T.StringType()))
    per_element = F.transform(elements, lambda e: F.from_json(e, schema, STRICT))
    is_array = first_character("line") == "["
    careful = (
        F.when(broken, F.array(F.from_json(F.col("_salvaged"), schema, STRICT)))
        .when(is_array, per_element)
        .otherwise(F.array(F.from_json(F.col("line"), schema, STRICT)))
    )
    records = F.when(odd, careful).otherwise(F.array(plain))
    return (
        lines.where(~is_blank("line"))
        .withColumn("_first", first)
        .withColumn("_salvaged", salvaged)
        .select(*keep, F.explode(records).alias("r"))
    )


def json_objects(lines: DataFrame, keep: Iterable[str] = ("path", "line_no")) -> DataFrame:
    """Every JSON object of valid lines, alone or in an array: ``keep``, ``position`` in the array and its ``text``."""
    first = first_character("line")
    # As text an object and a string that starts like one look the same; as variants they differ.
    typed = F.from_json("line", T.ArrayType(T.VariantType()), STRICT)
    objects = F.filter(
        F.from_json("line", T.ArrayType(T.StringType()), STRICT),
        lambda text, place: F.coalesce(F.schema_of_variant(typed[place]).startswith("OBJECT"), text.startswith("{")),
    )
    texts = F.when(first == "{", F.array("line")).when(first == "[", objects)
    return lines.where(is_valid_json("line")).select(*keep, F.posexplode(texts).alias("position", "text"))


def record_count(line: str = "line") -> Column:
    """How many records ``parse_records`` gives for a line, without reading its fields."""
    is_array = (first_character(line) == "[") & is_valid_json(line)
    return F.when(is_blank(line), 0).when(is_array, F.json_array_length(line)).otherwise(1)


def project_envelope(record: str = "r") -> list[Column]:
    """The seven columns every app shares, from a parsed raw record.

    The platform comes from ``annotations``, the date is the day of an exact
    ``yyyy-MM-dd HH:mm:ss`` time, and the probe fields are renamed.
    """
    r = record + "."
    return [
        F.col(r + "annotations.platform").alias("platform"),
        measurement_date(F.col(r + "measurement_start_time")).alias("date"),
        F.col(r + "probe_asn").alias("autonomous_system_number"),
        F.col(r + "probe_cc").alias("country"),
        F.col(r + "probe_network_name").alias("telecommunication_company"),
        F.col(r + "resolver_network_name").alias("resolver_network"),
        F.col(r + "test_name").alias("application"),
    ]


def app_fields(test: Column, record: str = "r") -> list[Column]:
    """status, failure, dns_blocking and tcp_blocking, each read from the raw
    field the row's app maps it to (see ``APPS``)."""
    out = []
    for column in ["status", "failure", "dns_blocking", "tcp_blocking"]:
        expr = None
        for name, spec in APPS.items():
            ref = spec.refs()[column]
            where = "." if ref.where == "top" else ".test_keys."
            src = F.col(record + where + ref.name)
            expr = F.when(test == name, src) if expr is None else expr.when(test == name, src)
        out.append(expr.alias(column))
    return out


def normalize_lines(
    lines: DataFrame,
    archive_root: str | None = None,
    keep: Iterable[str] = (),
    apps: Iterable[str] | None = None,
) -> DataFrame:
    """Flatten the raw lines of the four messaging apps into lake rows.

    The app is the object's test directory; lines of any other directory are
    dropped before parsing. ``source_file`` is the object path relative to
    ``archive_root`` (see ``relative_path``). Copies are kept: the table has
    no key. ``keep`` names extra input columns (such as ``path``) to carry
    along.
    """
    wanted = list(apps) if apps is not None else list(APPS)
    keep = list(keep)
    tagged = lines.withColumn("_test_dir", test_dir("path")).where(F.col("_test_dir").isin(wanted))
    parsed = parse_records(tagged, keep=["path", "_test_dir"] + [k for k in keep if k != "path"])
    return parsed.select(
        *project_envelope("r"),
        *app_fields(F.col("_test_dir"), "r"),
        relative_path("path", archive_root).alias("source_file"),
        *[F.col(k) for k in keep],
    )


def lake_rows(normalized: DataFrame) -> DataFrame:
    """Keep exactly the lake's twelve columns."""
    return normalized.select(*LAKE_COLUMNS)


def union_apps(*measurements: DataFrame) -> DataFrame:
    """Bag union of measurement frames by column name (copies kept)."""
    out = measurements[0].select(*LAKE_COLUMNS)
    for m in measurements[1:]:
        out = out.unionByName(m.select(*LAKE_COLUMNS))
    return out


def normalize_app(lines: DataFrame, test: str, archive_root: str | None = None) -> DataFrame:
    """Lake rows of one app's raw lines (its fixed schema and field mapping)."""
    return lake_rows(normalize_lines(lines, archive_root, apps=[test]))


class LineTable:
    """An archive held as a table of raw lines (``path``, ``line_no``, ``line``)."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def objects(self, paths: DataFrame) -> DataFrame:
        """Raw lines of the objects whose ``path`` is in ``paths`` (each once)."""
        wanted = paths.select("path").distinct()
        return self.lines.join(wanted, "path", "left_semi")

    def day(self, day: str, test: str) -> DataFrame:
        """Raw lines of every object under ``raw/<day>/*/*/<test>/`` (``day`` as
        ``YYYYMMDD``), found by path pattern."""
        return self.lines.where(
            (archive_day_text("path") == day) & (test_dir("path") == test)
        )

    def list_day(self, day: str, test: str) -> DataFrame:
        """Paths of the objects with lines under ``raw/<day>/*/*/<test>/``."""
        return self.day(day, test).select("path").distinct()

    def all(self) -> DataFrame:
        return self.lines

    def days_with_objects(self, start: str, end: str) -> list[str]:
        """Archive days (``YYYYMMDD``) from ``start`` to ``end`` holding objects."""
        day = archive_day_text("path")
        found = (
            self.lines.select(day.alias("d"))
            .where((F.col("d") >= start) & (F.col("d") <= end))
            .distinct()
            .orderBy("d")
        )
        return [r["d"] for r in found.collect()]


class ObjectStore:
    """An archive of gzipped JSON-lines objects in a file system.

    Objects are opened by the executors (``mapInArrow``), so a manifest of
    any length stays a distributed DataFrame and never becomes a path list on
    the driver. A listed object that has vanished gives no lines.
    """

    def __init__(self, spark: SparkSession, root: str, read_tasks: int | None = None):
        self.spark = spark
        self.root = root if root.endswith("/") else root + "/"
        self.read_tasks = read_tasks

    def objects(self, paths: DataFrame) -> DataFrame:
        wanted = paths.select("path").distinct()
        n = self.read_tasks or max(1, self.spark.sparkContext.defaultParallelism)
        return wanted.repartition(n, "path").mapInArrow(objectio.read_objects, RAW_LINES_SCHEMA)

    def list_day(self, day: str, test: str) -> DataFrame:
        """Paths under ``raw/<day>/*/*/<test>/`` ending in ``.jsonl.gz``.

        The hour and country folders are expanded level by level on the
        executors, and only the ``<hour>/<country>/<test>/`` folders are
        listed, so other tests' objects of the day are never enumerated.
        """
        from blockscope.sources.listing import list_prefixes, list_subfolders

        day_prefix = self.spark.createDataFrame([(self.root + f"raw/{day}/",)], "prefix string")
        countries = list_subfolders(list_subfolders(day_prefix))
        tests = countries.select(F.concat(F.col("prefix"), F.lit(test + "/")).alias("prefix"))
        listed = list_prefixes(tests)
        return listed.where(
            (test_dir("path") == test) & F.col("path").endswith(".jsonl.gz")
        ).select("path")

    def day(self, day: str, test: str) -> DataFrame:
        return self.objects(self.list_day(day, test))

    def days_with_objects(self, start: str, end: str) -> list[str]:
        """Archive days (``YYYYMMDD``) from ``start`` to ``end`` holding objects."""
        from blockscope.sources.listing import day_prefixes, list_prefixes

        s = f"{start[:4]}-{start[4:6]}-{start[6:]}"
        e = f"{end[:4]}-{end[4:6]}-{end[6:]}"
        listed = list_prefixes(day_prefixes(self.spark, s, e, self.root))
        found = listed.select(archive_day_text("path").alias("d")).distinct().orderBy("d")
        return [r["d"] for r in found.collect()]
