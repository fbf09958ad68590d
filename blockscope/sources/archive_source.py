"""The raw archive as a Spark data source, for batches and for streams.

Register it once, then read raw lines (``path``, ``line_no``, ``line``) by day::

    spark.dataSource.register(MeasurementArchive)
    spark.read.format("measurement_archive").option("root", "s3a://my-archive/").option("from", "20240101").load()

A stream takes the archive's days in order. Its offset is the last day read, so it lists only the days after
it, and the folders of a day are listed by the tasks that read them. Each object is opened once.

Options: ``root``; ``tests``, the test directories to read, parted by commas; ``from`` and ``to``, the first and last
day as YYYYMMDD; ``tasks``, the most tasks that share the hours of a batch. By default ``to`` is yesterday (UTC), because objects
still arrive during a day.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from blockscope.schema import ALL_TEST_DIRS
from blockscope.sources import objectio

# Executors may not have this package installed, so its functions travel with the tasks.
cloudpickle.register_pickle_by_value(objectio)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class HourFolders(InputPartition):
    """Hours of archive days that one task reads."""

    uris: list[str]


class _Folders:
    """Finds and reads the hour folders of archive days."""

    def __init__(self, options: dict[str, str]):
        self.root = options["root"].rstrip("/") + "/"
        self.tests = options.get("tests", ",".join(ALL_TEST_DIRS)).split(",")
        yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        self.tasks = int(options.get("tasks", "1000"))
        self.first, self.last = options.get("from", ""), options.get("to", yesterday.strftime("%Y%m%d"))

    def _children(self, folder: str) -> list[str]:
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(info.base_name for info in found if info.type == fs.FileType.Directory)

    def days(self) -> list[str]:
        """Days with a folder, within the chosen ones."""
        return [day for day in self._children(f"{self.root}raw/") if len(day) == 8 and day.isdigit() and self.first <= day <= self.last]

    def hours(self, days: list[str]) -> list[HourFolders]:
        uris = [f"{self.root}raw/{day}/{hour}/" for day in days for hour in self._children(f"{self.root}raw/{day}/")]
        return [HourFolders(uris[first :: self.tasks]) for first in range(min(self.tasks, len(uris)))]

    def read(self, partition: HourFolders) -> Iterator[pa.RecordBatch]:
        listed = objectio.list_objects([pa.RecordBatch.from_pydict({"prefix": partition.uris})])
        for batch in listed:
            paths = [path for path in batch["path"].to_pylist() if path.endswith(".jsonl.gz") and path.rsplit("/", 2)[1] in self.tests]
            yield from objectio.read_objects([pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})])


class ArchiveReader(_Folders, DataSourceReader):
    """Reads all chosen days at once."""

    def partitions(self) -> list[HourFolders]:
        return self.hours(self.days())


class ArchiveStreamReader(_Folders, DataSourceStreamReader):
    """Reads the days that came since the last batch; the offset is the last day read."""

    def initialOffset(self) -> dict:
        return {"day": ""}

    def latestOffset(self) -> dict:
        return {"day": max(self.days(), default="")}

    def partitions(self, start: dict, end: dict) -> list[HourFolders]:
        return self.hours([day for day in self.days() if start["day"] < day <= end["day"]])


class MeasurementArchive(DataSource):
    """Data source ``measurement_archive``."""

    @classmethod
    def name(cls) -> str:
        return "measurement_archive"

    def schema(self) -> str:
        return "path string, line_no bigint, line string"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)

    def streamReader(self, schema) -> ArchiveStreamReader:
        return ArchiveStreamReader(self.options)


def stream_archive(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Raw lines of the archive as a stream, day after day."""
    spark.dataSource.register(MeasurementArchive)
    return spark.readStream.format("measurement_archive").options(root=root, **options).load()
