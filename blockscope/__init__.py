"""blockscope: reachability analytics for messaging apps on Apache Spark.

The package turns raw network-measurement archives (gzipped JSON-lines
objects, one measurement per line) into a partitioned measurement lake,
feeds a search index from it and computes blocking analytics, all with the
DataFrame, SQL and Structured Streaming APIs.

Sub-packages:

* ``functions`` -- column expressions (verdicts, dates, paths, documents).
* ``sources``   -- readers: raw lines, listings, manifests, the lake.
* ``operators`` -- DataFrame -> DataFrame analytics and audits.
* ``plans``     -- batch jobs that load, merge, rewrite and export the lake.
* ``streaming`` -- incremental and continuously maintained jobs.
"""

from blockscope.schema import (
    APPS,
    LAKE_COLUMNS,
    MEASUREMENT_COLUMNS,
    PARTITION_COLUMNS,
)

__all__ = ["APPS", "LAKE_COLUMNS", "MEASUREMENT_COLUMNS", "PARTITION_COLUMNS"]
