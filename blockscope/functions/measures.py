"""Verdicts, failure classes and the blocking measures built on them.

A row's verdict, first match wins:

* ``blocked`` -- status is 'blocked', a failure is recorded, or either
  blocking flag is 'true';
* ``accessible`` -- status is 'ok' or either flag is 'false';
* ``unknown`` -- anything else.

Comparisons are exact and case-sensitive. A verdict signals possible
blocking; ordinary network faults also set ``failure``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKED = "blocked"
ACCESSIBLE = "accessible"
UNKNOWN = "unknown"

# Literal values of the raw status and flag fields.
STATUS_BLOCKED = "blocked"
STATUS_OK = "ok"
FLAG_TRUE = "true"
FLAG_FALSE = "false"

VERDICT_MEASURES = [
    "n",
    "n_blocked",
    "n_accessible",
    "n_unknown",
    "blocking_rate",
    "accessibility_rate",
]


def _true(c: Column) -> Column:
    # NULL comparisons count as false.
    return F.coalesce(c, F.lit(False))


def is_blocked(
    status: str = "status",
    failure: str = "failure",
    dns: str = "dns_blocking",
    tcp: str = "tcp_blocking",
) -> Column:
    """True when the row's verdict is ``blocked``."""
    return (
        _true(F.col(status) == STATUS_BLOCKED)
        | F.col(failure).isNotNull()
        | _true(F.col(dns) == FLAG_TRUE)
        | _true(F.col(tcp) == FLAG_TRUE)
    )


def is_accessible(
    status: str = "status",
    failure: str = "failure",
    dns: str = "dns_blocking",
    tcp: str = "tcp_blocking",
) -> Column:
    """True when the row's verdict is ``accessible``."""
    ok = (
        _true(F.col(status) == STATUS_OK)
        | _true(F.col(dns) == FLAG_FALSE)
        | _true(F.col(tcp) == FLAG_FALSE)
    )
    return ~is_blocked(status, failure, dns, tcp) & ok


def verdict() -> Column:
    """The verdict text of a measurement row."""
    return (
        F.when(is_blocked(), F.lit(BLOCKED))
        .when(is_accessible(), F.lit(ACCESSIBLE))
        .otherwise(F.lit(UNKNOWN))
    )


def rate(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def measure_aggs() -> list[Column]:
    """Aggregates giving ``n``, ``n_blocked``, ``n_accessible``, ``n_unknown``.

    Written as sums of 0/1 so that Spark combines them map-side before the
    shuffle.
    """
    b = is_blocked()
    a = is_accessible()
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(b, 1).otherwise(0)).cast("bigint").alias("n_blocked"),
        F.sum(F.when(a, 1).otherwise(0)).cast("bigint").alias("n_accessible"),
        F.sum(F.when(b | a, 0).otherwise(1)).cast("bigint").alias("n_unknown"),
    ]


def with_rates(df, blocked: str = "n_blocked", accessible: str = "n_accessible"):
    """Add ``blocking_rate`` and ``accessibility_rate`` over blocked + accessible."""
    den = F.col(blocked) + F.col(accessible)
    return df.withColumn("blocking_rate", rate(F.col(blocked), den)).withColumn(
        "accessibility_rate", rate(F.col(accessible), den)
    )


# Failure texts that point at a specific censorship technique.
FAILURE_CLASSES = {
    "dns_nxdomain_error": "dns_blocking",
    "connection_reset": "tcp_reset",
    "ssl_unknown_authority": "tls_interception",
}
# Substrings that suggest throttling or IP filtering.
THROTTLING_MARKERS = ["timeout", "refused"]
THROTTLING_CLASS = "throttling_or_ip_filter"
OTHER_CLASS = "other"


def failure_class(failure: Column | str = "failure") -> Column:
    """The censorship indicator a failure text suggests (NULL for no failure).

    Exact, case-sensitive matching with no trimming.
    """
    f = F.col(failure) if isinstance(failure, str) else failure
    expr = None
    for text, cls in FAILURE_CLASSES.items():
        expr = (F.when(f == text, F.lit(cls)) if expr is None else expr.when(f == text, F.lit(cls)))
    throttled = None
    for marker in THROTTLING_MARKERS:
        m = f.contains(marker)
        throttled = m if throttled is None else throttled | m
    return expr.when(throttled, F.lit(THROTTLING_CLASS)).when(
        f.isNotNull(), F.lit(OTHER_CLASS)
    )
