"""Path utilities for any file system Spark is configured for: HDFS, an object store or a local disk."""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing

from pyspark.sql import SparkSession


class StoragePath:
    """Hadoop FileSystem wrapper for file operations that the DataFrame reader and writer do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, relative_path: str) -> StoragePath:
        joined_path = copy.copy(self)
        joined_path._path = self._make_path(self._path, relative_path)
        return joined_path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> Iterator[str]:
        """Lazily yield the entry names in this directory, or nothing if it does not exist."""
        if self.exists():
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def count_visible(self) -> int:
        """Count the directory's entries, excluding the `.` and `_` prefixed ones that Parquet readers skip."""
        return len(self._files.globStatus(self._path.suffix("/[^._]*")) or ())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, text: str) -> None:
        """Create a new file via a temporary file and a rename, so partial content is never visible."""
        temp_path = self._path.suffix(".draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def move_to(self, target: StoragePath) -> None:
        """Move this file or directory to `target`, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(
                f"could not move {self._path.toString()} to {target._path.toString()}"
            )

    def remove(self) -> None:
        self._files.delete(self._path, True)


def move_all(moves: Iterable[tuple[StoragePath, StoragePath]]) -> None:
    """Apply the moves in order, rolling back the completed ones if any move fails."""
    with ExitStack() as rollback:
        for source, target in moves:
            source.move_to(target)
            rollback.callback(target.move_to, source)
        rollback.pop_all()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files at or under `paths`."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
