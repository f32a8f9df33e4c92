"""Directory listing and small-file I/O on any file system accessible to Spark."""

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{},"})
# Transfer in chunks: Py4J encodes bytes as text, multiplying memory use in Python and the JVM.
_BYTES_PER_CALL = 2**20


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return path.translate(_GLOB_ESCAPES)


@dataclass(frozen=True, order=True)
class FileEntry:
    """A file or directory entry, ordered by modification time (oldest first), then by name."""

    modified_ms: int
    name: str
    path: str


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._path(location).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under ``path``."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_path(self, pattern: str) -> str | None:
        """Return the last of :meth:`paths`, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def entries(self, pattern: str) -> list[FileEntry]:
        """Return the entries that match a glob pattern, oldest first."""
        return sorted(
            FileEntry(
                status.getModificationTime(),
                status.getPath().getName(),
                status.getPath().toString(),
            )
            for status in self._matches(pattern)
        )

    def create(self, path: str, content: bytes) -> None:
        """Create a file that becomes visible only once fully written. Fail if it already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._hadoop.create(self._path(temp_path), False)) as stream:
            for offset in range(0, len(content), _BYTES_PER_CALL):
                stream.write(content[offset : offset + _BYTES_PER_CALL])
        self.move(temp_path, path)

    def create_json(self, path: str, content: Any) -> None:
        self.create(path, json.dumps(content).encode())

    def read(self, path: str) -> bytes:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b""))

    def read_json(self, path: str) -> Any:
        return json.loads(self.read(path))

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line, including its line break. Supports compressed files."""
        hadoop_path = self._path(path)
        with closing(self._hadoop.open(hadoop_path)) as stream:
            codec = self._codecs.getCodec(hadoop_path)
            decompressed_stream = codec.createInputStream(stream) if codec else stream
            scanner = getattr(self._jvm, "java.util.Scanner")(
                decompressed_stream, "UTF-8"
            )
            return scanner.findWithinHorizon(r"\S[^\r\n]*\r?\n?", 0)

    @cached_property
    def _codecs(self) -> Any:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )

    def move(self, source: str, target: str) -> None:
        """Move a fully written file or directory to ``target``, which must not exist."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target}")

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self._hadoop.setTimes(self._path(path), epoch_ms, -1)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory path and delete the directory on exit."""
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def _matches(self, pattern: str) -> Sequence:
        return self._hadoop.globStatus(self._path(pattern)) or []


class Journal:
    """An append-only log of small, sequentially numbered JSON records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def _paths(self) -> list[str]:
        return self._files.paths(f"{literal_path(self._folder)}/*.json")

    def append(self, record: dict) -> None:
        self._files.create_json(
            f"{self._folder}/{len(self._paths()):010d}.json", record
        )

    def records(self) -> list[dict]:
        return [self._files.read_json(path) for path in self._paths()]

    def last(self) -> dict | None:
        paths = self._paths()
        return self._files.read_json(paths[-1]) if paths else None
