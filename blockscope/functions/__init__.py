"""Column expressions shared by sources, operators and jobs.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation.
"""

from blockscope.functions.dates import measurement_date
from blockscope.functions.measures import (
    VERDICT_MEASURES,
    failure_class,
    is_accessible,
    is_blocked,
    measure_aggs,
    rate,
    verdict,
    with_rates,
)
from blockscope.functions.paths import archive_day, relative_path, test_dir

__all__ = [
    "VERDICT_MEASURES",
    "archive_day",
    "failure_class",
    "is_accessible",
    "is_blocked",
    "measure_aggs",
    "measurement_date",
    "rate",
    "relative_path",
    "test_dir",
    "verdict",
    "with_rates",
]
