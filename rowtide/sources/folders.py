"""Recursive file listing and file access on the executors.

Spark's built-in file sources skip empty files and those whose names start with a dot or an underscore, and can
only load a file in full. This source lists every file. It supports the same file systems as PyArrow: local or
mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from rowtide.workspace import resolve_hadoop_path, register_pickle_by_value

register_pickle_by_value(__name__)

LISTING_SCHEMA = "folder string, path string, file_size bigint"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning the ``folder`` URI, relative ``path`` and ``file_size`` of each."""
    return _load_listing(spark, spark.read, folder)


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full ``list_files`` result as a micro-batch whenever a file is added, removed or changes size."""
    return _load_listing(spark, spark.readStream, folder)


class FileOpener:
    """Opens listed files, reusing one connection per folder. A file deleted after listing is read as empty."""

    def __init__(self):
        self._folders: dict[str, tuple[FileSystem, str]] = {}

    def __call__(self, folder: str, path: str) -> pa.NativeFile:
        if folder not in self._folders:
            self._folders[folder] = FileSystem.from_uri(folder)
        file_system, root = self._folders[folder]
        try:
            return file_system.open_input_stream(f"{root}/{path}", compression=None)
        except FileNotFoundError:
            return pa.BufferReader(b"")


def _load_listing(spark: SparkSession, reader, folder: str) -> DataFrame:
    hadoop_fs, path = resolve_hadoop_path(spark, folder)
    uri = re.sub(
        "^s3[an]:", "s3:", hadoop_fs.makeQualified(path).toUri().toASCIIString()
    )
    spark.dataSource.register(_ListingDataSource)
    num_tasks = spark.sparkContext.defaultParallelism
    return reader.load(
        format=_ListingDataSource.name(),
        schema=LISTING_SCHEMA,
        folder=uri,
        tasks=num_tasks,
    )


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rowtide_folder_listing"

    def reader(self, schema) -> DataSourceReader:
        return _ListingReader(self.options["folder"], int(self.options["tasks"]))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingStreamReader(self.reader(schema))


class _ListingReader(DataSourceReader):
    """Lists files in parallel by distributing subfolders across tasks."""

    def __init__(self, folder: str, tasks: int):
        self.folder, self.tasks = folder, tasks

    def partitions(self) -> list[InputPartition]:
        file_system, root = FileSystem.from_uri(self.folder)
        entries = file_system.get_file_info(FileSelector(root))
        scan_dirs = [
            (root, False),
            *(
                (entry.path, True)
                for entry in entries
                if entry.type == FileType.Directory
            ),
        ]
        return [
            InputPartition(scan_dirs[i :: self.tasks])
            for i in range(min(self.tasks, len(scan_dirs)))
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, str, int]]:
        file_system, root = FileSystem.from_uri(self.folder)
        for base_dir, recursive in partition.value:
            for entry in file_system.get_file_info(
                FileSelector(base_dir, allow_not_found=True, recursive=recursive)
            ):
                if entry.is_file:
                    yield self.folder, entry.path.removeprefix(root).lstrip(
                        "/"
                    ), entry.size


class _ListingStreamReader(DataSourceStreamReader):
    """Uses a digest of all file paths and sizes as the stream offset, so file timestamps are ignored."""

    def __init__(self, lister: _ListingReader):
        self.lister = lister

    def initialOffset(self) -> dict:
        return {"digest": ""}

    def latestOffset(self) -> dict:
        files = (
            f"{path}/{size}"
            for part in self.lister.partitions()
            for _, path, size in self.lister.read(part)
        )
        return {
            "digest": hex(
                sum(
                    int.from_bytes(hashlib.sha256(file.encode()).digest())
                    for file in files
                )
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.lister.partitions()

    def read(self, partition: InputPartition) -> Iterator[tuple[str, str, int]]:
        return self.lister.read(partition)
