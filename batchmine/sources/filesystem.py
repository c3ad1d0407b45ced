"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

# A job may record its arguments in this file in its output directory. Readers skip it because of the leading underscore.
ARGUMENTS_FILE = "_arguments.json"


class StorageUsage(NamedTuple):
    """Total size in bytes, file count and directory count."""

    size: int
    files: int
    folders: int


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def usage(self, path: str) -> StorageUsage:
        """Return the storage usage of a path, including its subdirectories."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return StorageUsage(
            summary.getLength(), summary.getFileCount(), summary.getDirectoryCount()
        )

    def holds_only_job_output(self, path: str) -> bool:
        """Return whether ``path`` is a directory that contains only Spark job output."""
        fs, hadoop_path = self._locate(path)
        output_statuses = (
            fs.globStatus(
                hadoop_path.suffix(
                    f"/{{part-*,_SUCCESS,_temporary,.*.crc,{ARGUMENTS_FILE}*}}"
                )
            )
            or []
        )
        return fs.getFileStatus(hadoop_path).isDirectory() and len(
            fs.listStatus(hadoop_path)
        ) == len(output_statuses)

    def names(self, path: str) -> list[str]:
        """Return the names of a directory's immediate children, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def stamp(self, pattern: str) -> list[list]:
        """Return the path, size and modification time of each glob match, as a fingerprint to detect rewritten inputs."""
        fs, hadoop_path = self._locate(pattern)
        status_by_path = {
            status.getPath().toString(): status
            for status in fs.globStatus(hadoop_path) or []
        }
        return [
            [path, self.usage(path).size, status.getModificationTime()]
            for path, status in sorted(status_by_path.items())
        ]

    def read(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: str) -> None:
        """Atomically create a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"Another writer has created {path}")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def resolve_save_mode(
    spark: SparkSession,
    input_paths: Iterable[str],
    output_paths: Iterable[str | None],
    overwrite: bool,
) -> str:
    """Validate a job's paths before it runs, and return the save mode for its outputs.

    An existing output is rejected unless ``overwrite`` is set, and even then only the output of an
    earlier job may be replaced. An output that overlaps an input or another output is always
    rejected, because writing to it would delete or corrupt that data.
    """
    fs = HadoopFileSystem(spark)
    reserved_paths = [fs.qualified(path).rstrip("/") + "/" for path in input_paths]
    for output_path in filter(None, output_paths):
        qualified_path = fs.qualified(output_path).rstrip("/") + "/"
        for reserved_path in reserved_paths:
            if qualified_path.startswith(reserved_path) or reserved_path.startswith(
                qualified_path
            ):
                raise ValueError(f"The output {output_path} overlaps {reserved_path}")
        if fs.exists(output_path):
            if not overwrite:
                raise FileExistsError(
                    f"{output_path} exists; ask for overwriting to replace it"
                )
            if not fs.holds_only_job_output(output_path):
                raise FileExistsError(
                    f"{output_path} is not the output of an earlier job and will not be replaced"
                )
        reserved_paths.append(qualified_path)
    return "overwrite" if overwrite else "errorifexists"
