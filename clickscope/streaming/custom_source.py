"""A user-defined, replayable streaming source of ad-click records.

The source reads new Parquet files under a path, one input partition for each row
group. An offset says which files it covers: all that are older than a week before
the newest one, and by name those since. A file is therefore read once, whatever
its name, and an uncommitted batch covers the same files when it runs again.
"""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

CLICK_SOURCE_SCHEMA = "record_id BIGINT, arrival_ts TIMESTAMP, value STRING"
#: Files may appear up to this many seconds after the time they were last changed at.
NAMED_SECONDS = 7 * 86400


class RowGroup(InputPartition):
    def __init__(self, path: str, number: int):
        super().__init__((path, number))
        self.path, self.number = path, number


class ClickFileStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]

    def _files(self):
        """The file system, and the time of each Parquet file below the path."""
        import pyarrow.fs as pafs
        system, root = pafs.FileSystem.from_uri(self.path) if "://" in self.path else (pafs.LocalFileSystem(), self.path)
        found = system.get_file_info(root)
        if found.type != pafs.FileType.File:
            found = system.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
        hidden = lambda path: os.path.basename(path).startswith(("_", "."))
        return system, {f.path: f.mtime_ns // 1_000_000_000 for f in (found if isinstance(found, list) else [found])
                        if f.type == pafs.FileType.File and f.path.endswith(".parquet") and not hidden(f.path)}

    def initialOffset(self) -> dict:
        return {"since": 0, "files": []}

    def latestOffset(self) -> dict:
        _, files = self._files()
        since = max(files.values(), default=0) - NAMED_SECONDS
        return {"since": max(since, 0), "files": sorted(path for path, time in files.items() if time >= since)}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        import pyarrow.parquet as pq
        row_groups = []
        system, files = self._files()
        before, after = set(start["files"]), set(end["files"])
        new = [path for path, time in files.items()
               if time >= start["since"] and path not in before and (time < end["since"] or path in after)]
        for path in sorted(new):
            with system.open_input_file(path) as file:
                groups = pq.ParquetFile(file).num_row_groups
            row_groups += [RowGroup(path, number) for number in range(groups)]
        return row_groups

    def read(self, partition: RowGroup):
        import pyarrow as pa
        import pyarrow.parquet as pq
        schema = pa.schema([("record_id", pa.int64()), ("arrival_ts", pa.timestamp("us", "UTC")), ("value", pa.string())])
        with self._files()[0].open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.number], columns=schema.names):
                yield batch.cast(schema)

    def commit(self, end: dict) -> None:
        return None


class ClickFileSource(DataSource):
    """``spark.readStream.format("click_files").option("path", p)``."""

    @classmethod
    def name(cls) -> str:
        return "click_files"

    def schema(self) -> str:
        return CLICK_SOURCE_SCHEMA

    def streamReader(self, schema):
        return ClickFileStreamReader(self.options)


def read_click_files(spark: SparkSession, path: str) -> DataFrame:
    # Ship this module's classes to the Python workers by value, so they need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ClickFileSource)
    return spark.readStream.format("click_files").option("path", path).load()
