"""Path utilities for Hadoop-compatible file systems: HDFS, object stores and local disk."""

from __future__ import annotations

import json
from fnmatch import fnmatchcase
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A thin wrapper around a Hadoop path, for directory listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> SharedPath:
        self._files.mkdirs(self._path)
        return self

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid4().hex}").make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def glob(self, pattern: str) -> list[SharedPath]:
        statuses = self._files.globStatus((self / pattern)._path) or []
        return [
            SharedPath(self.spark, status.getPath().toString()) for status in statuses
        ]

    def replaceable(self, *allowed_patterns: str) -> str:
        """Check that the directory is safe to overwrite and return its path.

        Spark's overwrite mode deletes everything in the target directory. To prevent data loss from
        a mistyped path, raise `FileExistsError` if it contains anything other than Spark's part and
        marker files or entries matching `allowed_patterns`.
        """
        patterns = ("part-*", "_SUCCESS", "_temporary", *allowed_patterns)
        for status in self._files.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if not any(fnmatchcase(name, pattern) for pattern in patterns):
                raise FileExistsError(
                    f"{self} holds {name}, which is not an earlier output"
                )
        return str(self)

    def move_to(self, target: SharedPath) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def write_json(self, value: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        temp_file = (
            SharedPath(self.spark, self._path.getParent().toString())
            / f"_draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
