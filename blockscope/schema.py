"""Data model: the measurement table and the per-app raw field mappings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eleven measurement fields, in table order.
MEASUREMENT_COLUMNS = [
    "platform",
    "date",
    "autonomous_system_number",
    "country",
    "telecommunication_company",
    "resolver_network",
    "application",
    "status",
    "failure",
    "dns_blocking",
    "tcp_blocking",
]

# The lake also keeps the archive object each row came from, relative to the
# archive root, so that a reload can replace exactly that object's rows.
LAKE_COLUMNS = MEASUREMENT_COLUMNS + ["source_file"]

# Hive-style partition levels of the lake, outermost first.
PARTITION_COLUMNS = ["date", "country", "application"]

LAKE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "date" else T.StringType(), True)
        for c in LAKE_COLUMNS
    ]
)

# Exact text of the one accepted measurement time layout.
MEASUREMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class FieldRef:
    """A raw leaf: ``where`` is "top" for a top-level field or "keys" for one
    inside ``test_keys``."""

    where: str
    name: str


@dataclass(frozen=True)
class AppSpec:
    """How one app's raw test maps onto the four app-specific columns."""

    test_dir: str
    status: FieldRef
    failure: FieldRef
    dns_blocking: FieldRef
    tcp_blocking: FieldRef

    def refs(self) -> dict[str, FieldRef]:
        return {
            "status": self.status,
            "failure": self.failure,
            "dns_blocking": self.dns_blocking,
            "tcp_blocking": self.tcp_blocking,
        }

    def top_fields(self) -> list[str]:
        return [r.name for r in self.refs().values() if r.where == "top"]

    def key_fields(self) -> list[str]:
        return [r.name for r in self.refs().values() if r.where == "keys"]


def _top(name: str) -> FieldRef:
    return FieldRef("top", name)


def _keys(name: str) -> FieldRef:
    return FieldRef("keys", name)


# Raw field of each app-specific column. Telegram's HTTP flag is stored as
# dns_blocking; whatsapp and signal read their flags, and facebook messenger
# its status and failure, from top-level fields.
APPS: dict[str, AppSpec] = {
    "whatsapp": AppSpec(
        "whatsapp",
        status=_keys("whatsapp_web_status"),
        failure=_keys("whatsapp_web_failure"),
        dns_blocking=_top("dns_blocking"),
        tcp_blocking=_top("tcp_blocking"),
    ),
    "telegram": AppSpec(
        "telegram",
        status=_keys("telegram_web_status"),
        failure=_keys("telegram_web_failure"),
        dns_blocking=_keys("telegram_http_blocking"),
        tcp_blocking=_keys("telegram_tcp_blocking"),
    ),
    "signal": AppSpec(
        "signal",
        status=_keys("signal_backend_status"),
        failure=_keys("signal_backend_failure"),
        dns_blocking=_top("dns_blocking"),
        tcp_blocking=_top("tcp_blocking"),
    ),
    "facebookmessenger": AppSpec(
        "facebookmessenger",
        status=_top("status"),
        failure=_top("failure"),
        dns_blocking=_keys("facebook_dns_blocking"),
        tcp_blocking=_keys("facebook_tcp_blocking"),
    ),
}

# The order in which the daily schedule loads the apps.
DAILY_ORDER = ["telegram", "whatsapp", "signal", "facebookmessenger"]

# Test directories of the archive: the four apps plus web connectivity,
# which is catalogued but never normalized.
ALL_TEST_DIRS = ["whatsapp", "telegram", "facebookmessenger", "webconnectivity", "signal"]

# Top-level fields of the envelope shared by every app.
ENVELOPE_FIELDS = [
    "annotations",
    "measurement_start_time",
    "probe_asn",
    "probe_cc",
    "probe_network_name",
    "resolver_network_name",
    "test_name",
    "test_keys",
]

# Values an application column takes in the lake (record test_name).
APPLICATION_NAMES = ["whatsapp", "telegram", "signal", "facebook_messenger"]


def declared_top_fields(test_dir: str) -> list[str]:
    """Top-level raw keys the fixed schema of ``test_dir`` reads."""
    spec = APPS.get(test_dir)
    if spec is None:
        return []
    return ENVELOPE_FIELDS + spec.top_fields()


def app_raw_schema(test_dir: str) -> T.StructType:
    """The fixed raw schema of one app: envelope plus its own fields."""
    spec = APPS[test_dir]
    return _raw_schema(spec.top_fields(), spec.key_fields())


def union_raw_schema() -> T.StructType:
    """One schema that reads the fields of all four apps at once.

    Every leaf is a string, so a field another app does not declare can only
    add a column, never change how the declared ones parse.
    """
    tops: list[str] = []
    keys: list[str] = []
    for spec in APPS.values():
        tops += [f for f in spec.top_fields() if f not in tops]
        keys += [f for f in spec.key_fields() if f not in keys]
    return _raw_schema(tops, keys)


def _raw_schema(tops: list[str], keys: list[str]) -> T.StructType:
    s = T.StringType()
    return T.StructType(
        [
            T.StructField("annotations", T.StructType([T.StructField("platform", s)])),
            T.StructField("measurement_start_time", s),
            T.StructField("probe_asn", s),
            T.StructField("probe_cc", s),
            T.StructField("probe_network_name", s),
            T.StructField("resolver_network_name", s),
            T.StructField("test_name", s),
        ]
        + [T.StructField(f, s) for f in tops]
        + [T.StructField("test_keys", T.StructType([T.StructField(k, s) for k in keys]))]
    )
