"""A data source for lakes of ``<date>/<channel>/<file>`` that opens only the folders a query asks for.

``find_files`` lists files by date and channel; equality, ``IN`` and range
filters on these two columns reach the listing, so other folders are not even
looked into.  Unlike Spark's own file sources it lists names that start with
``_``, such as run manifests.  ``read_files`` then fetches the contents of
whatever files are left, dealt out by path, so one very large folder is read by
many tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, LessThan, LessThanOrEqual)

PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
FOLDERS_PER_TASK = 50
BATCH_BYTES = 16_000_000  # contents held at once by a task that reads files
COMPARISONS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge,
               LessThan: operator.lt, LessThanOrEqual: operator.le, In: lambda name, values: name in values}


@dataclass
class Folders(InputPartition):
    """Date and channel folders that one task lists."""

    names: list[tuple[str, str]]


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    found, path = fs.FileSystem.from_uri(root) if ":/" in root else (fs.LocalFileSystem(), root)
    return found, path.rstrip("/")


def _children(files: fs.FileSystem, path: str, kind: fs.FileType) -> list[fs.FileInfo]:
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted((info for info in found if info.type == kind), key=lambda info: info.base_name)


class LakeReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root
        self.wanted: dict[str, list[tuple[Callable, object]]] = {"lake_date": [], "channel_username": []}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for found in filters:
            compare = COMPARISONS.get(type(found))
            if compare and len(found.attribute) == 1 and found.attribute[0] in self.wanted:
                self.wanted[found.attribute[0]].append((compare, found.value))
            else:
                yield found

    def _keeps(self, column: str, name: str) -> bool:
        return all(compare(name, value) for compare, value in self.wanted[column])

    def partitions(self) -> list[Folders]:
        files, root = open_root(self.root)
        names = [(day.base_name, channel.base_name)
                 for day in _children(files, root, fs.FileType.Directory) if self._keeps("lake_date", day.base_name)
                 for channel in _children(files, day.path, fs.FileType.Directory)
                 if self._keeps("channel_username", channel.base_name)]
        return [Folders(names[at:at + FOLDERS_PER_TASK]) for at in range(0, len(names), FOLDERS_PER_TASK)] or [Folders([])]

    def read(self, partition: Folders) -> Iterator[tuple]:
        files, root = open_root(self.root)
        for day, channel in partition.names:
            for info in _children(files, f"{root}/{day}/{channel}", fs.FileType.File):
                yield f"{day}/{channel}/{info.base_name}", day, channel, info.mtime, info.size


class LakeFiles(DataSource):
    """``spark.read.format("lake_files").load(root)``"""

    @classmethod
    def name(cls) -> str:
        return "lake_files"

    def schema(self) -> str:
        return "path string, lake_date string, channel_username string, modified timestamp, bytes bigint"

    def reader(self, schema) -> LakeReader:
        return LakeReader(self.options["path"])


def find_files(spark: SparkSession, root: str) -> DataFrame:
    """Files two folders deep: path under ``root``, lake_date, channel_username, modified, bytes.

    Filter the result directly to keep other folders from being listed.  A
    missing or empty lake has no rows.
    """
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(LakeFiles)
    return spark.read.format("lake_files").load(root)


def read_files(found: DataFrame, root: str, tasks: int | None = None) -> DataFrame:
    """``path``, ``modified`` and ``content`` (bytes) of listed files; one deleted since its listing is left out."""
    schema = pa.schema([("path", pa.string()), ("modified", pa.timestamp("us", "UTC")), ("content", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = open_root(root)
        rows, size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                with files.open_input_stream(f"{top}/{row['path']}") as stream:
                    rows.append(row | {"content": stream.read()})
            except FileNotFoundError:
                continue
            size += len(rows[-1]["content"])
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    listed = found.select("path", "modified")
    dealt = listed.repartition(tasks, "path") if tasks else listed.repartition("path")
    return dealt.mapInArrow(fetch, "path string, modified timestamp, content binary")


def read_documents(spark: SparkSession, root: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """A message lake's listing (path, modified, content as text) of the days from ``first_day`` to ``last_day``."""
    found = find_files(spark, root).where(F.endswith("path", F.lit(".json")))
    if first_day is not None:
        found = found.where(F.col("lake_date") >= first_day)
    if last_day is not None:
        found = found.where(F.col("lake_date") <= last_day)
    return read_files(found, root).withColumn("content", F.col("content").cast("string"))
