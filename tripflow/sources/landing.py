"""Discover and archive the files that providers deliver to the landing directory."""

import hashlib
import itertools
import posixpath
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.feeds import FEED_BY_FILE_NAME, Feed
from tripflow.functions.csv_text import parse_header_fields
from tripflow.functions.times import EPOCH
from tripflow.sources.datasets import create_file_stream_reader, create_local_dataframe
from tripflow.sources.files import FileStatus, FileSystem

# Providers reuse file names. On an archive path collision, the file goes in a subdirectory named after its load ID.
_REDELIVERY_FOLDER = re.compile("redelivery-([0-9a-f]{32})/")


class BadHeader(ValueError):
    """Non-retryable error for a file that cannot be loaded as delivered."""


@dataclass(frozen=True)
class DeliveredFile(FileStatus):
    """A file in the landing directory or the archive. `relative` is its original delivery path."""

    stated_feed: Feed | None = None
    planned_load_id: str | None = None

    @property
    def name(self) -> str:
        return posixpath.basename(self.relative)

    @property
    def feed(self) -> Feed | None:
        """The feed specified by the caller, or else the one inferred from the file name."""
        return self.stated_feed or FEED_BY_FILE_NAME.get(self.name)

    @property
    def load_id(self) -> str:
        """The load ID. Only valid if the file is at its final path or was assigned an ID by `bound_for`."""
        redelivery_match = _REDELIVERY_FOLDER.search(self.path)
        return self.planned_load_id or (
            redelivery_match[1] if redelivery_match else self.load_id_at(self.path)
        )

    def load_id_at(self, path: str, duplicate_index: int = 0) -> str:
        identity = (
            f"{path}\n{self.size}\n{self.modified_at.isoformat()}\n{duplicate_index}"
        )
        return hashlib.sha256(identity.encode()).hexdigest()[:32]


def bound_for(fs: FileSystem, archive: str, file: DeliveredFile) -> DeliveredFile:
    """Assign a pending file the first load ID not used by an archived file.

    The ID is stable across retries until the file is archived. After that, another file counts as a new delivery
    even if it has the same name, size and modification time.
    """
    archive_path = fs.qualified(f"{archive}/{file.relative}")
    existing_id = (
        fs.exists(archive_path)
        and replace(file, **vars(fs.status(archive_path))).load_id
    )
    candidates = (
        file.load_id_at(archive_path, duplicate_index)
        for duplicate_index in itertools.count()
    )
    unused_ids = (
        load_id
        for load_id in candidates
        if load_id != existing_id
        and not fs.exists(_redelivery_path(archive_path, load_id))
    )
    return replace(file, planned_load_id=next(unused_ids))


def sort_by_arrival(files: Iterable[DeliveredFile]) -> list[DeliveredFile]:
    """Sort by modification time, then by path in natural sort order, so drop 9 precedes drop 10."""

    def sort_key(file: DeliveredFile) -> tuple:
        tokens = re.split("([0-9]+)", file.relative)
        return file.modified_at, [
            int(token) if index % 2 else token for index, token in enumerate(tokens)
        ]

    return sorted(files, key=sort_key)


def list_files(
    spark: SparkSession, directory: str, entries: Iterable[str] | None = None
) -> list[DeliveredFile]:
    """Recursively list the files in a directory in arrival order, optionally restricted to `entries`.

    Returns an empty list if the directory does not exist.
    """
    fs = FileSystem(spark, directory)
    return sort_by_arrival(
        DeliveredFile(
            file.path,
            _REDELIVERY_FOLDER.sub("", file.relative),
            file.size,
            file.modified_at,
        )
        for file in (fs.walk(directory, entries) if fs.exists(directory) else [])
    )


def arrivals(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """Stream metadata for new files whose names match a feed, without reading their contents."""
    FileSystem(spark, landing).make_folder(landing)
    files = create_file_stream_reader(
        spark, "path string, modificationTime timestamp, length bigint, content binary"
    ).load(
        landing,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="{" + ",".join(FEED_BY_FILE_NAME) + "}",
        maxFilesPerTrigger=files_per_batch,
    )
    return files.select(
        "path", "length", F.unix_millis("modificationTime").alias("millis")
    )


def get_batch_files(batch: DataFrame, landing: str) -> list[DeliveredFile]:
    """Return the files in one micro-batch of `arrivals`."""
    prefix = FileSystem(batch.sparkSession, landing).qualified(landing) + "/"
    return [
        DeliveredFile(
            path,
            path.removeprefix(prefix),
            size,
            EPOCH + timedelta(milliseconds=millis),
        )
        for path, size, millis in batch.collect()
    ]


class EmptyFileFinder:
    """Scan the landing directory for empty files, which trigger a micro-batch of `arrivals` but produce no rows."""

    def __init__(self, spark: SparkSession, landing: str):
        self._spark = spark
        self._landing = landing
        self._complete_drops: set[str] = set()
        self._found: set[DeliveredFile] = set()

    def find_new(self) -> set[DeliveredFile]:
        """Return newly discovered empty files. A drop directory is not rescanned once it contains a delivery."""
        drop_dirs = set(FileSystem(self._spark, self._landing).entries(self._landing))
        files = [
            file
            for file in list_files(
                self._spark, self._landing, drop_dirs - self._complete_drops
            )
            if file.feed
        ]
        self._complete_drops = drop_dirs & (
            self._complete_drops | {posixpath.dirname(file.relative) for file in files}
        )
        previously_found, self._found = self._found, {
            file for file in files if not file.size
        }
        return self._found - previously_found


def files_to_dataframe(
    spark: SparkSession, files_by_location: Mapping[str, Iterable[DeliveredFile]]
) -> DataFrame:
    """Build a DataFrame with one row per file, using the mapping key as `location`."""
    rows = (
        (
            file.relative,
            file.name,
            file.feed and file.feed.table_name,
            file.load_id,
            location,
        )
        for location, files in files_by_location.items()
        for file in files
    )
    schema = "source_file string, file_name string, table_name string, load_id string, location string"
    return create_local_dataframe(spark, rows, schema)


def read_header_names(fs: FileSystem, file: DeliveredFile) -> tuple[str, ...]:
    """Read the column names from a file's header, trimmed and lowercased."""
    if file.size == 0:
        raise BadHeader("the file is empty")
    return tuple(
        name.strip(" ").lower()
        for name in parse_header_fields(fs.first_line(file.path))
    )


def move_into(fs: FileSystem, file: DeliveredFile, target_dir: str) -> None:
    """Move a file to the same relative path under `target_dir`, or to a redelivery subdirectory on collision."""
    target_path = f"{target_dir}/{file.relative}"
    fs.move(
        file.path,
        (
            _redelivery_path(target_path, file.load_id)
            if fs.exists(target_path)
            else target_path
        ),
    )


def _redelivery_path(path: str, load_id: str) -> str:
    return f"{posixpath.dirname(path)}/redelivery-{load_id}/{posixpath.basename(path)}"
