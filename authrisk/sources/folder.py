"""Small-file I/O on shared storage, using the Spark session's Hadoop file system configuration."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_ENTRIES_WHEN_EMPTY = 6


class AppendOnlyFolder:
    """A folder in which files are added but never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        return self._files.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        """Return whether the folder contains a file called `name`."""
        return self._files.isFile(self._child(name))

    def file_names(self) -> list[str]:
        """List the top-level files, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._hadoop_path(self.path))
        names = (entry.getPath().getName() for entry in entries if entry.isFile())
        return [name for name in names if not name.startswith((".", "_"))]

    def folder_names(self) -> list[str]:
        """List the top-level subfolders, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._hadoop_path(self.path))
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return [name for name in names if not name.startswith((".", "_"))]

    def make(self, name: str = "") -> str:
        """Create the folder, or its subfolder `name`, if it does not exist, and return the path."""
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def read(self, name: str) -> bytes:
        """Read the contents of a file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def parquet_footer(self, name: str) -> tuple[list[str], int]:
        """Read the column names and row count from a flat Parquet file's footer, without running a Spark job."""
        parquet_package = "org.apache.parquet.hadoop"
        open_file = getattr(
            self.spark._jvm, f"{parquet_package}.util.HadoopInputFile"
        ).fromPath
        input_file = open_file(self._child(name), self._files.getConf())
        with closing(
            getattr(self.spark._jvm, f"{parquet_package}.ParquetFileReader").open(
                input_file
            )
        ) as reader:
            fields = reader.getFileMetaData().getSchema().getFields().toArray()
            return [field.getName() for field in fields], reader.getRecordCount()

    def has_rows(self) -> bool:
        """Return whether the Parquet table that Spark just wrote here has any rows.

        An empty write produces at most one data file, plus marker and checksum files.
        """
        entries = self._files.listStatus(self._hadoop_path(self.path))
        if len(entries) > _MAX_ENTRIES_WHEN_EMPTY:
            return True
        named_entries = ((entry, entry.getPath().getName()) for entry in entries)
        return any(
            entry.isDirectory() or self.parquet_footer(name)[1]
            for entry, name in named_entries
            if name[0] not in "._"
        )

    def add(self, name: str, content: bytes) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or subfolder to its final name, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
