"""Parquet files as a stream with a cap on the rows of a micro-batch.

Spark's own file source counts files, so one large file is one large batch. Here
a position is a row in a file, files being read in the order in which they were
written, and a batch ends after ``rows_per_batch`` rows wherever that is. Tasks
get up to ``ROWS_PER_TASK`` rows each and read only the row groups with these.

Files are opened with Arrow, so the path may be local or on any store that Arrow
knows by its scheme.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 100_000
#: Before the first row of any file.
START = {"written": 0, "path": "", "row": 0}


@dataclass
class Rows(InputPartition):
    """Some neighbouring rows of one file."""

    path: str
    first: int
    end: int


class CappedReader(DataSourceStreamReader):
    """Deals the rows behind the last position into batches."""

    def __init__(self, schema: StructType, path: str, rows_per_batch: int):
        self.schema, self.path, self.cap = schema, path, rows_per_batch
        self.at: dict = START
        self.sizes: dict[str, int] = {}

    def _files(self, since: dict) -> Iterator[tuple[int, str]]:
        """(time written, path) from the file of position ``since`` on."""
        store, path = fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path)
        found = store.get_file_info(path)
        infos = store.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
        data = ((i.mtime_ns or 0, i.path) for i in infos if i.type == fs.FileType.File and i.base_name[0] not in "._")
        return (f for f in sorted(data) if f >= (since["written"], since["path"]))

    def _open(self, path: str) -> pq.ParquetFile:
        store = fs.FileSystem.from_uri(self.path)[0] if "://" in self.path else fs.LocalFileSystem()
        return pq.ParquetFile(store.open_input_file(path))

    def _stretches(self, start: dict) -> Iterator[tuple[int, str, int, int]]:
        """(time written, path, first row, number of rows) of each file with rows behind ``start``."""
        for written, path in self._files(start):
            if path not in self.sizes:
                with self._open(path) as file:
                    self.sizes[path] = file.metadata.num_rows
            first = start["row"] if (written, path) == (start["written"], start["path"]) else 0
            if first < self.sizes[path]:
                yield written, path, first, self.sizes[path]

    def initialOffset(self) -> dict:
        return START

    def latestOffset(self) -> dict:
        end, room = self.at, self.cap
        for written, path, first, size in self._stretches(self.at):
            end = {"written": written, "path": path, "row": min(size, first + room)}
            room -= end["row"] - first
            if not room:
                break
        return end

    def partitions(self, start: dict, end: dict) -> list[Rows]:
        self.at, found = end, []  # a restarted stream tells its position this way
        for written, path, first, size in self._stretches(start):
            if (written, path) > (end["written"], end["path"]):
                break
            last = end["row"] if path == end["path"] else size
            found += [Rows(path, i, min(i + ROWS_PER_TASK, last)) for i in range(first, last, ROWS_PER_TASK)]
        return found

    def read(self, partition: Rows) -> Iterator[pa.RecordBatch]:
        wanted, at = to_arrow_schema(self.schema), 0
        with self._open(partition.path) as file:
            for group in range(file.num_row_groups):
                size = file.metadata.row_group(group).num_rows
                if at < partition.end and at + size > partition.first:
                    row = at
                    for batch in file.iter_batches(10_000, [group], columns=self.schema.names):
                        part = batch.slice(max(0, partition.first - row), max(0, partition.end - max(row, partition.first)))
                        row += len(batch)
                        if len(part):
                            yield part.select(self.schema.names).cast(wanted)
                at += size


class CappedParquet(DataSource):
    """The format ``capped_parquet`` with the options path and rows_per_batch."""

    @classmethod
    def name(cls) -> str:
        return "capped_parquet"

    def streamReader(self, schema: StructType) -> CappedReader:
        return CappedReader(schema, self.options["path"], int(self.options["rows_per_batch"]))


def stream_rows(spark: SparkSession, path: str, schema: StructType, rows_per_batch: int) -> DataFrame:
    """The Parquet file or folder at ``path`` as a stream of at most ``rows_per_batch`` rows a micro-batch."""
    spark.dataSource.register(CappedParquet)
    return spark.readStream.format("capped_parquet").schema(schema).option("rows_per_batch", rows_per_batch).load(path)
