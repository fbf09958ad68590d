"""Reference SQL (DuckDB dialect) that states what a report returns.

Each ``sql/<name>.sql`` computes the report ``<name>`` directly over the
tables, registered as views under their names. The tests run both and
compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of report name to its reference SQL text."""
    out = {}
    for f in resources.files("blockscope.plans").joinpath("sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
