"""File and directory operations on any file system that Spark is configured for.

This module handles only paths, sizes and small metadata files; Spark tasks read and write the data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from os import PathLike
from os.path import commonprefix
from typing import Any

from pyspark.sql import SparkSession

STAGING_FOLDER = "_staging"
HISTORY_FOLDER = "_history"
MAX_CONCURRENT_CALLS = 16


@dataclass(frozen=True)
class Location:
    """A fully qualified path. Pass ``str(location)`` to Spark writers."""

    uri: str
    _file_system: Any = field(compare=False, repr=False)
    _jvm: Any = field(compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: AnyPath) -> Location:
        if isinstance(path, Location):
            return path
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            file_system.makeQualified(hadoop_path).toString(), file_system, spark._jvm
        )

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, child: str) -> Location:
        return replace(self, uri=f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return replace(self, uri=self.uri.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob characters such as ``*`` and ``[`` escaped for Spark readers."""
        return re.sub(r"([{}\[\]*?\\])", r"\\\1", self.uri)

    @property
    def url(self) -> str:
        """The URL-encoded path, as it appears in Spark's ``_metadata.file_path`` column."""
        return self._path.toUri().toString()

    @property
    def depth(self) -> int:
        """The number of slash-separated segments in the URI."""
        return self.uri.count("/") + 1

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> Iterator[Location]:
        """Yield paths under this directory that match ``pattern``, skipping hidden ones."""
        return replace(self, uri=f"{self.pattern}/{pattern}").matches()

    def matches(self) -> Iterator[Location]:
        """Like ``glob``, with this path itself as the pattern."""
        statuses = self._file_system.globStatus(self._path) or ()
        locations = (
            replace(self, uri=status.getPath().toString()) for status in statuses
        )
        return (
            location
            for location in locations
            if not location.name.startswith(("_", "."))
        )

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._path):
            raise OSError(f"Cannot create {self}")

    def make_scratch_folder(self, prefix: str) -> Location:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}_{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def move_to(self, target: Location) -> None:
        """Rename this file or directory; ``target`` must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file; it must not already exist."""
        temp_file = self.parent / f".draft_{uuid.uuid4().hex}"
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    @cached_property
    def _path(self) -> Any:
        return self._new("org.apache.hadoop.fs.Path", self.uri)

    def _new(self, java_class: str, *args: Any) -> Any:
        return getattr(self._jvm, java_class)(*args)


AnyPath = str | PathLike | Location


def build_glob_pattern(locations: Sequence[Location]) -> str:
    """Build a Spark glob pattern matching exactly these paths, which must share a file system."""
    patterns = [location.pattern for location in locations]
    common_dir = commonprefix(patterns).rpartition("/")[0]
    relative_paths = (
        pattern[len(common_dir) + 1 :].replace(",", r"\,") for pattern in patterns
    )
    return f"{common_dir}/{{{','.join(relative_paths)}}}"


def call_concurrently(func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool, since object store calls have high latency."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    call_concurrently(lambda move: Location.move_to(*move), moves)


@dataclass(frozen=True)
class StagingArea:
    """A private directory where a job writes and validates its output before publishing it."""

    folder: Location
    history: Location

    def publish(
        self, staged_path: Location, target: Location, backup_name: str
    ) -> None:
        """Move ``staged_path`` to ``target``, backing up any existing version.

        An existing ``target`` is never deleted. It is saved as ``backup_name`` in this run's
        history directory for audits and rollbacks, and is restored if the move fails.
        """
        if not target.exists():
            staged_path.move_to(target)
            return
        backup_path = self.history / backup_name
        target.move_to(backup_path)
        try:
            staged_path.move_to(target)
        except BaseException:
            backup_path.move_to(target)
            raise


@contextmanager
def staging_under(
    root: Location, keep_if_noted: str | None = None
) -> Iterator[StagingArea]:
    """Create a staging directory under ``root`` and delete any unpublished output on exit.

    On error, it is kept for the next job to recover if an entry matches the ``keep_if_noted`` glob.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex}"
    staging_dir = root / STAGING_FOLDER / run_id
    staging_dir.make_folder()
    succeeded = False
    try:
        yield StagingArea(staging_dir, root / HISTORY_FOLDER / run_id)
        succeeded = True
    finally:
        if succeeded or not (keep_if_noted and any(staging_dir.glob(keep_if_noted))):
            staging_dir._file_system.delete(staging_dir._path, True)
