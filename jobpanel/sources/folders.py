"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from os import PathLike

from pyspark.sql import SparkSession

from jobpanel.errors import ConcurrentWrite


class Folder:
    """A path on one of the session's Hadoop file systems. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._here = self._files.makeQualified(hadoop_path)
        self.path: str = self._here.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._here, name))

    def is_file(self) -> bool:
        return self._files.isFile(self._here)

    def names(self) -> list[str]:
        """Return the sorted names of the immediate child files and directories."""
        if not self._files.exists(self._here):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._here)
        )

    def file_sizes(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size in bytes of each file."""
        for status in self._files.listStatus(self._here):
            if status.isDirectory():
                yield from (self / status.getPath().getName()).file_sizes()
            else:
                yield status.getPath().toString(), status.getLen()

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._here).getLength()

    def remove(self) -> None:
        self._files.delete(self._here, True)

    def read_record(self, name: str) -> dict:
        stream = self._files.open(self._new_path(self._here, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, record: dict) -> None:
        """Create a JSON file atomically. Raise ``ConcurrentWrite`` rather than overwrite an existing file."""
        temp_path = self._new_path(self._here, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if name in self or not self._files.rename(
            temp_path, self._new_path(self._here, name)
        ):
            raise ConcurrentWrite(f"{self.path}/{name} was written by another job.")
