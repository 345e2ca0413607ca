"""Helpers for paths and small control files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A folder at a Hadoop URI (such as ``s3a://`` or ``hdfs://``) or a plain path. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._system = spark._jvm.System
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str) -> str:
        """Return the full path of ``name`` for a Spark reader or writer."""
        return f"{self.root}/{name}" if name else self.root

    def takes_unicode_names(self) -> bool:
        """Return whether non-ASCII file names are safe. Java corrupts them on local disk under a non-UTF-8 locale."""
        return (
            self._fs.getUri().getScheme() != "file"
            or self._system.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._locate(name)).isFile()

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files at or under ``name``."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def modified_at(self, name: str) -> datetime:
        """Return the modification time of ``name`` as a naive UTC datetime."""
        millis = self._fs.getFileStatus(self._locate(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC).replace(tzinfo=None)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match ``pattern``."""
        return sorted(name for name, _ in self._matches(pattern))

    def files(self, pattern: str) -> dict[str, int]:
        """Map each file that matches ``pattern`` to its size in bytes, sorted by name."""
        return dict(
            sorted(
                (name, status.getLen())
                for name, status in self._matches(pattern)
                if status.isFile()
            )
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if ``name`` exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(
        self, source: str, target: str, target_folder: "Folder | None" = None
    ) -> None:
        """Move a file or folder within this folder, or to ``target_folder`` if given. Fails if ``target`` exists."""
        target_folder = target_folder or self
        destination = target_folder._locate(target)
        if self._fs.exists(destination):
            raise FileExistsError(target_folder.path(target))
        parent = destination.getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._locate(source), destination):
            raise OSError(
                f"could not move {self.path(source)} to {target_folder.path(target)}"
            )

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._locate(name), epoch_millis, -1)

    def make_temporary(self, prefix: str) -> str:
        """Create a randomly named subfolder and return its name. It is deleted when the JVM exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return name

    @contextmanager
    def temporary(self, prefix: str, keep_on_error: bool = False) -> Iterator[str]:
        """Yield the name of a new temporary subfolder, deleted on exit. ``keep_on_error`` preserves it on failure."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        skip_cleanup = keep_on_error
        self._fs.mkdirs(self._locate(name))
        try:
            yield name
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._fs.delete(self._locate(name), True)

    def _matches(self, pattern: str) -> Iterator[tuple]:
        depth = pattern.count("/") + 1
        for status in (
            self._fs.globStatus(self._new_path(f"{escape_glob(self.root)}/{pattern}"))
            or []
        ):
            yield "/".join(status.getPath().toString().split("/")[-depth:]), status

    def _locate(self, name: str):
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.root}")
        return self._new_path(self.path(name))


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path``. Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
