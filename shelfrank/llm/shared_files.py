"""Binary file I/O for tasks, on a file system shared by all executors.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits only the rows
of successful attempts, which form the directory's manifest, and readers open only the files listed there.
A failed or retried attempt therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from shelfrank.sources.files import Folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified with the scheme of the file system Spark resolves it to."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory, which must be missing or empty, and return its fully qualified path."""
    folder = Folder(spark, qualify_path(spark, path))
    if folder.find("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.path


def task_attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"


def open_output(path: str) -> pa.NativeFile:
    """Create a file for writing. `path` must be fully qualified (see `qualify_path`)."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. `path` must be fully qualified (see `qualify_path`)."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, fs_path = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(f"s3:{fs_path}" if scheme == "s3a" else path)
