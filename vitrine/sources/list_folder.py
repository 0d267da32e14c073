"""A folder of URL list files as a table, with every file that lies below it.

Spark's own readers pass over files whose names begin with ``_`` or ``.``; list files may have any name, size
and line breaks.  So this is a source of its own, which lists the folder once and deals its files to tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vitrine.sources.url_lists import ingest_url_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package installed

#: Files are read together up to so many bytes.
TOGETHER = 32 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/", 1)[0] else (fs.LocalFileSystem(), path)


@dataclass
class Files(InputPartition):
    names: list[str]


class ListFolder(DataSource):
    """``spark.read.format("list_folder").load(folder)``: ``file`` (its path below the folder), ``body``, ``written_at``.

    A file that is not UTF-8 text has no body."""

    @classmethod
    def name(cls) -> str:
        return "list_folder"

    def schema(self) -> str:
        return "file string, body string, written_at timestamp"

    def reader(self, schema) -> "ListFolderReader":
        return ListFolderReader(self.options["path"].rstrip("/"))


class ListFolderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[Files]:
        system, folder = file_system(self.folder)
        parts, size = [Files([])], 0
        for info in sorted(system.get_file_info(fs.FileSelector(folder, recursive=True)), key=lambda i: i.path):
            if info.type != fs.FileType.File:
                continue
            if size + info.size > TOGETHER and parts[-1].names:
                parts.append(Files([]))
                size = 0
            parts[-1].names.append(info.path[len(folder) + 1 :])
            size += info.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(self.folder)
        for name in partition.names:
            with system.open_input_file(f"{folder}/{name}") as file:
                content = file.read()
            try:
                body = content.decode()
            except UnicodeDecodeError:
                body = None
            written = system.get_file_info(f"{folder}/{name}").mtime
            columns = [pa.array([name]), pa.array([body], pa.string()), pa.array([written], pa.timestamp("us", "UTC"))]
            yield pa.record_batch(columns, ["file", "body", "written_at"])


def read_list_folder(spark: SparkSession, folder: str, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ordered entries of every valid list file below ``folder``, and the files that are not valid lists.

    Entries: ``file, position, category, url``; the file's name names its category through the profiles.
    Others: ``file, reason`` (bad_json or unknown_list)."""
    spark.dataSource.register(ListFolder)
    files = spark.read.format("list_folder").load(folder)
    entries, others = ingest_url_lists(files.select(F.col("file").alias("file_id"), F.col("file").alias("path"), "body", "written_at"), profiles)
    return entries.withColumnRenamed("file_id", "file"), others.select(F.col("file_id").alias("file"), "reason")
