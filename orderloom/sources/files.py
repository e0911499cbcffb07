"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *names)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by a catalog."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, join(folder, pattern))
    return fs.globStatus(hadoop_path) or []


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if the folder is missing."""
    return [
        status.getPath().getName() for status in _glob_statuses(spark, folder, pattern)
    ]


def find_last_matching_path(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the path of the last glob match in sorted order, or None if nothing matches."""
    statuses = _glob_statuses(spark, folder, pattern)
    return join(folder, statuses[-1].getPath().getName()) if len(statuses) else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. See ``create_bytes``."""
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def replace_files(spark: SparkSession, sources_by_target: Mapping[str, str]) -> None:
    """Overwrite each target with a copy of its small source file, without exposing partial writes.

    All sources are copied to hidden temporary files next to their targets before any is renamed into place.
    """
    renames = []
    for target, source in sources_by_target.items():
        source_fs, source_path = _resolve_hadoop_path(spark, source)
        fs, temp_path = _resolve_hadoop_path(
            spark, join(posixpath.dirname(target), f".{uuid.uuid4().hex}.draft")
        )
        with closing(source_fs.open(source_path)) as reader, closing(
            fs.create(temp_path, False)
        ) as writer:
            reader.transferTo(writer)
        renames.append((fs, temp_path, _resolve_hadoop_path(spark, target)[1]))
    for fs, temp_path, target_path in renames:
        if not fs.rename(temp_path, target_path):
            _rename_with_overwrite(spark, fs, temp_path, target_path)


def _rename_with_overwrite(spark: SparkSession, fs, source_path, target_path) -> None:
    """Rename over an existing file, which requires an explicit option on file systems such as HDFS."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(source_path, target_path, options)


class ManagedFolder:
    """A new folder with a unique name under ``parent``.

    All deletes in the library go through this class, so only folders created by the current run can be deleted.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = join(parent, self.name)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    @contextmanager
    def removed_afterwards(self) -> Iterator[str]:
        try:
            yield self.path
        finally:
            self.remove()
