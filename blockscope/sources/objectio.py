"""Per-task object I/O, shipped to executors by value (no package install needed)."""

from __future__ import annotations


def read_objects(batches, lines_per_batch=8192):
    """mapInArrow body: stream each object's JSON lines on the executor.

    Objects are decompressed as a stream and emitted in Arrow batches of at
    most ``lines_per_batch`` lines, so a huge object never sits whole in a
    task's memory. Line ends are \\n, \\r\\n and \\r, as for Hadoop's line
    reader; undecodable bytes become U+FFFD. A listed object that has vanished
    gives no lines.
    """
    import io

    import pyarrow as pa
    from pyarrow import fs as pafs

    out_schema = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])

    def emit(uri, start, rows):
        n = len(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([uri] * n, pa.string()), pa.array(range(start, start + n), pa.int64()), pa.array(rows, pa.string())],
            schema=out_schema,
        )

    for batch in batches:
        for uri in batch.column("path").to_pylist():
            if uri is None:
                continue
            filesystem, p = pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            info = filesystem.get_file_info(p)
            if info.type == pafs.FileType.NotFound or info.size == 0:
                continue
            codec = "gzip" if uri.endswith(".gz") else None
            with filesystem.open_input_stream(p, compression=codec) as raw:
                text = io.TextIOWrapper(io.BufferedReader(raw), encoding="utf-8", errors="replace", newline=None)
                rows, start = [], 0
                for line in text:
                    rows.append(line[:-1] if line.endswith("\n") else line)
                    if len(rows) >= lines_per_batch:
                        yield emit(uri, start, rows)
                        start += len(rows)
                        rows = []
                if rows:
                    yield emit(uri, start, rows)


def list_objects(batches):
    """mapInArrow body: list every object under each prefix on the executor."""
    import datetime

    import pyarrow as pa
    from pyarrow import fs as pafs

    out_schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("last_modified", pa.string())])
    for batch in batches:
        paths, sizes, times = [], [], []
        for prefix in batch.column("prefix").to_pylist():
            scheme = "s3a://" if prefix.startswith("s3a://") else ""
            filesystem, base = pafs.FileSystem.from_uri(prefix.replace("s3a://", "s3://", 1))
            sel = pafs.FileSelector(base, recursive=True, allow_not_found=True)
            for info in filesystem.get_file_info(sel):
                if info.type != pafs.FileType.File:
                    continue
                rel = info.path[len(base.rstrip("/")):].lstrip("/")
                paths.append(prefix.rstrip("/") + "/" + rel if scheme or "://" in prefix else prefix.rstrip("/") + "/" + rel)
                sizes.append(info.size)
                mtime = info.mtime
                if mtime is not None and mtime.tzinfo is None:
                    mtime = mtime.replace(tzinfo=datetime.timezone.utc)
                times.append(
                    None if mtime is None else mtime.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
                )
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(sizes, pa.int64()), pa.array(times, pa.string())],
            schema=out_schema,
        )


def list_children(batches):
    """mapInArrow body: the sub-folders directly under each prefix."""
    import pyarrow as pa
    from pyarrow import fs as pafs

    out_schema = pa.schema([("prefix", pa.string())])
    for batch in batches:
        found = []
        for prefix in batch.column("prefix").to_pylist():
            filesystem, base = pafs.FileSystem.from_uri(prefix.replace("s3a://", "s3://", 1))
            sel = pafs.FileSelector(base, recursive=False, allow_not_found=True)
            for info in filesystem.get_file_info(sel):
                if info.type == pafs.FileType.Directory:
                    name = info.path.rstrip("/").rsplit("/", 1)[-1]
                    found.append(prefix.rstrip("/") + "/" + name + "/")
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], schema=out_schema)
