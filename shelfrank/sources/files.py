"""Small-file operations on any Hadoop-compatible file system, using the Spark session's credentials."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def mounted_path(self) -> str | None:
        """Return the OS path, or None if the folder is not on a local or mounted file system."""
        uri = self._files.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def move_to(self, path: str) -> None:
        """Move the folder to `path` on the same file system. The target must not already exist."""
        target = self._new_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._location, target):
            raise FileExistsError(f"{self.path} could not become {path}")

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder and sorted by name."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._glob(pattern)
        ]

    def read_last(self, suffix: str) -> str | None:
        """Return the text of the last file by name that ends in `suffix`, or None if no file matches."""
        statuses = self._glob(f"*{suffix}")
        if not statuses:
            return None
        stream = self._files.open(statuses[-1].getPath())
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._location, f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._new_path(self._location, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"another writer published {target} first")

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
