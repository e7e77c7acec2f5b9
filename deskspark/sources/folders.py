"""Listing of attachment folders as a Spark data source.

Spark's own file sources skip empty files and names that start with ``_`` or ``.``, which
are attachments like any other here.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

BATCH_FILES = 10_000


class FileListing(DataSource):
    """Files that lie directly in the folders of the option ``folders`` (a JSON list of
    absolute paths or addresses of a store), without reading their contents."""

    @classmethod
    def name(cls) -> str:
        return "file_listing"

    def schema(self) -> str:
        return "folder string, filename string, size bigint, modified_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(json.loads(self.options["folders"]))


class _FolderReader(DataSourceReader):
    """One task per folder; no listing passes through the driver."""

    def __init__(self, folders: list[str]):
        self.folders = folders

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(folder) for folder in self.folders]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(partition.value)
        files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File]
        for at in range(0, len(files), BATCH_FILES):
            some = files[at : at + BATCH_FILES]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([partition.value] * len(some)),
                    pa.array([f.base_name for f in some]),
                    pa.array([f.size for f in some], pa.int64()),
                    pa.array([f.mtime for f in some], pa.timestamp("us", "UTC")),
                ],
                names=["folder", "filename", "size", "modified_at"],
            )


def read_attachment_folders(spark: SparkSession, *folders: str) -> DataFrame:
    """Every file of the attachment folders: folder, filename, size and modified_at.

    Empty files and hidden names are listed; subfolders are not entered. A missing folder
    fails the query. Split a large store into several folders to list them side by side.
    """
    spark.dataSource.register(FileListing)
    files = spark.read.format("file_listing").option("folders", json.dumps(folders)).load()
    return files.withColumn("modified_at", files["modified_at"].cast("timestamp_ntz"))
