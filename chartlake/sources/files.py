"""File operations for table storage on any file system that Spark supports."""

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# A file's fully qualified path and its modification time in milliseconds.
FileVersion = tuple[str, int]

# Names that Hadoop omits from local listings: checksum files and names that cannot be decoded.
_EXCLUDED_NAME_PATTERN = re.compile(r"(?s)\A(?=\.).*\.crc\Z|[\udc80-\udcff]")
_LOCAL_FS_CLASS = "org.apache.hadoop.fs.LocalFileSystem"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system, where Python can open it directly."""
        return is_instance_of(
            self._spark.sparkContext._gateway, self._files, _LOCAL_FS_CLASS
        )

    def last_match(self) -> str | None:
        """Return the lexicographically last name matching this path as a glob, or None."""
        matches = self._files.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the fully qualified matches."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def filled_files(self) -> Iterator[FileVersion]:
        """Recursively list the non-empty files under this directory, using paginated listing."""
        if self.is_mounted():
            return _list_local_files(self.qualified().removeprefix("file:"))
        return self._hadoop_files()

    def _hadoop_files(self) -> Iterator[FileVersion]:
        iterator_stack = [self._files.listStatusIterator(self._path)]
        while iterator_stack:
            if not iterator_stack[-1].hasNext():
                iterator_stack.pop()
            elif (entry := iterator_stack[-1].next()).isDirectory():
                iterator_stack.append(self._files.listStatusIterator(entry.getPath()))
            elif entry.getLen():
                yield entry.getPath().toString(), entry.getModificationTime()

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def read_bytes(self) -> bytes:
        # On a local disk, Hadoop's checksum file lookup fails for names containing a colon.
        has_colon = ":" in self._path.getName() and self._files.getScheme() == "file"
        stream = (self._files.getRawFileSystem() if has_colon else self._files).open(
            self._path
        )
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_version(self, mtime_ms: int) -> bytes | None:
        """Return the file's bytes, or None if it is missing or its mtime differs from ``mtime_ms``."""
        if not self.exists():
            return None
        content = self.read_bytes()
        status = self._files.getFileStatus(self._path)
        return content if status.getModificationTime() == mtime_ms else None

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_folder(self, target: "Location") -> None:
        """Atomically rename this directory, failing if the target already exists."""
        renamed = not target.exists() and self._files.rename(self._path, target._path)
        # If a concurrent writer has just created the target, Hadoop moves this directory inside it.
        if not renamed or (target / self._path.getName()).exists():
            raise FileExistsError(str(target))

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load many paths like ``reader.load``, but without a Py4J call per path."""
    java_paths = spark._jvm.org.apache.commons.lang3.StringUtils.split(
        "\0".join(paths), "\0"
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


def read_local_file(path: str, mtime_ms: int) -> bytes | None:
    """Read a local file like ``Location.read_version``, for executor tasks, which have no session."""
    with suppress(FileNotFoundError, IsADirectoryError, NotADirectoryError):
        with open(path.removeprefix("file:"), "rb", buffering=0) as stream:
            content = stream.read()
            status = os.fstat(stream.fileno())
        return content if status.st_mtime_ns // 1_000_000 == mtime_ms else None
    return None


def _list_local_files(directory: str) -> Iterator[FileVersion]:
    """List non-empty local files recursively as Hadoop would, avoiding several Py4J calls per file."""
    with os.scandir(directory) as entries:
        for entry in entries:
            if _EXCLUDED_NAME_PATTERN.search(entry.name) or (
                entry.is_symlink() and not os.path.exists(entry)
            ):
                continue
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield from _list_local_files(entry.path)
                elif (status := entry.stat()).st_size:
                    yield f"file:{entry.path}", status.st_mtime_ns // 1_000_000
