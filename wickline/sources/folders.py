"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Renaming onto an existing file fails on HDFS but overwrites it locally, so serialize creation across a job's threads.
_CREATE_LOCK = Lock()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, such as brackets and braces, so readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop file system. Lists, creates and renames entries, but never deletes them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def holds_data(self) -> bool:
        """Return whether the path is a file, or a directory with at least one entry that Spark would read."""
        return self._fs.isFile(self._hadoop_path(self.path)) or any(
            self.names("[^_.]*")
        )

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names of directory entries that match a glob pattern."""
        matches = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
            )
            or []
        )
        return (status.getPath().getName() for status in matches)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as file:
            return file.readAllBytes().decode()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if ``name`` already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        with closing(self._fs.create(temp_path)) as file:
            file.write(text.encode())
        with _CREATE_LOCK:
            if self.has(name):
                return False
            if not self._fs.rename(temp_path, self._child(name)) and not self.has(name):
                raise OSError(f"Could not create {name} in {self.path}.")
            return not self._fs.exists(temp_path)

    def rename(self, old_name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}.")

    def date_in_order(self, file_names: Sequence[str]) -> None:
        """Set ascending modification times so a file stream reads the files in the given order."""
        latest_mtime = self._fs.getFileStatus(
            self._hadoop_path(self.path)
        ).getModificationTime()
        for offset_seconds, name in enumerate(reversed(file_names)):
            self._fs.setTimes(
                self._child(name), latest_mtime - 1000 * offset_seconds, -1
            )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
