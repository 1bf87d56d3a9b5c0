"""File operations using the Hadoop FileSystem API, supporting HDFS, object stores and local directories."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tripflow.functions.times import EPOCH

# File system calls are I/O-bound, so run this many concurrently.
PARALLEL_FILE_CALLS = 8


@dataclass(frozen=True)
class FileStatus:
    """File metadata. `relative` is the path relative to the listed directory, and `modified_at` is in UTC."""

    path: str
    relative: str
    size: int
    modified_at: datetime


class FileSystem:
    """Wrapper for the Hadoop file system at `location`. It creates and moves files; only `discard` deletes them."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._paths_of = self._hadoop.fs.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the percent-encoded URI, matching Spark's `_metadata.file_path`."""
        return self._path(self.qualified(path)).toUri().toString()

    def status(self, path: str) -> FileStatus:
        """Return a file's metadata, with `relative` set to its path from the file system root."""
        status = self._fs.getFileStatus(self._path(path))
        return self._described(status, status.getPath().toUri().getPath().lstrip("/"))

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def total_bytes(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def entries(self, directory: str) -> list[str]:
        """List the entry names in a directory, fetching them from the JVM in a single batch."""
        paths = self._as_sequence(self._paths_of(self._statuses(directory))).mkString(
            "\0"
        )
        return [posixpath.basename(path) for path in paths.split("\0") if path]

    def names(self, directory: str) -> Iterator[str]:
        """List the entries that Spark would read, excluding hidden files such as markers and checksums."""
        return (
            name for name in self.entries(directory) if not name.startswith(("_", "."))
        )

    def walk(
        self, directory: str, entries: Iterable[str] | None = None
    ) -> Iterator[FileStatus]:
        """Recursively list files in a directory or its given `entries`, including empty files that Spark omits."""
        with ThreadPoolExecutor(PARALLEL_FILE_CALLS) as pool:
            listings = pool.map(
                partial(self._files_in, directory),
                self.entries(directory) if entries is None else entries,
            )
            return chain.from_iterable(listings)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Apply the moves in order, rolling back the completed ones on failure."""
        for index, (source, target) in enumerate(moves):
            try:
                self.move(source, target)
            except Exception:
                for original_path, moved_path in reversed(moves[:index]):
                    self.move(moved_path, original_path)
                raise

    def discard(self, directory: str) -> None:
        """Recursively delete a directory. Only use this if the current run wrote every file in it."""
        self._fs.delete(self._path(directory), True)

    def first_line(self, path: str) -> str:
        """Read the first line of a text file, with no length limit."""
        reader = self._hadoop.util.LineReader(self._fs.open(self._path(path)))
        try:
            line = self._hadoop.io.Text()
            reader.readLine(line)
            return line.toString().removeprefix("\N{BYTE ORDER MARK}")
        finally:
            reader.close()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def add_file(self, directory: str, suffix: str, content: bytes) -> None:
        """Atomically write a small file under a unique name."""
        name = uuid.uuid4().hex + suffix
        temp_path = self._path(f"{directory}/_{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(f"{directory}/{name}")):
            raise OSError(f"cannot publish {name} in {directory}")

    def _files_in(self, directory: str, relative_path: str) -> list[FileStatus]:
        path = f"{directory}/{relative_path}"
        status = self._fs.getFileStatus(self._path(path))
        if not status.isDirectory():
            return [self._described(status, relative_path)]
        return [
            file
            for name in self.entries(path)
            for file in self._files_in(directory, f"{relative_path}/{name}")
        ]

    def _statuses(self, directory: str) -> Iterable[JavaObject]:
        return self._fs.listStatus(self._path(directory))

    @staticmethod
    def _described(status: JavaObject, relative_path: str) -> FileStatus:
        modified_at = EPOCH + timedelta(milliseconds=status.getModificationTime())
        return FileStatus(
            status.getPath().toString(), relative_path, status.getLen(), modified_at
        )
