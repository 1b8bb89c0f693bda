"""File system utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import ctypes
import errno
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Linux renameat2(2) constants, and the errno values that indicate an atomic exchange is unsupported.
AT_FDCWD, RENAME_EXCHANGE = -100, 2
EXCHANGE_UNSUPPORTED_ERRNOS = (errno.EINVAL, errno.ENOSYS, errno.ENOTSUP, errno.EXDEV)


class Folder:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_location(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes under this path, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def data_file_count(self) -> int:
        """Count the files under this path recursively, excluding the `_SUCCESS` marker."""
        file_count = self._files.getContentSummary(self._location).getFileCount()
        return (
            file_count - 1
            if file_count > 1 and self.child("_SUCCESS").exists()
            else file_count
        )

    def names(self) -> list[str]:
        """Return the sorted names of the immediate child files and directories."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching a glob pattern, if any."""
        matches = self._files.globStatus(self._to_location(self._location, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def rename(self, name: str) -> None:
        """Rename to `name`, a name or path resolved against the parent directory. Fails if the target exists."""
        target = self._to_location(self._location.getParent(), name)
        if self._files.exists(target) or not self._files.rename(self._location, target):
            raise FileExistsError(target.toString())

    def finish_move(self, target: Folder) -> None:
        """Resume an interrupted non-atomic rename by moving the files that are missing from `target`.

        Object stores rename file by file. Each copy is atomic, so files already in `target` are skipped.
        """
        if not self.exists():
            return
        if not target.exists():
            if not self._files.rename(self._location, target._location):
                raise OSError(f"cannot move {self.path} to {target.path}")
        elif self._files.getFileStatus(self._location).isDirectory():
            for name in self.names():
                self.child(name).finish_move(target.child(name))

    def exchange(self, other: Folder) -> bool:
        """Atomically swap this path with `other`. Return False without changes if the file system lacks support."""
        uris = [
            self._files.makeQualified(folder._location).toUri()
            for folder in (self, other)
        ]
        if uris[0].getScheme() != "file" or os.name != "posix":
            return False
        renameat2 = getattr(ctypes.CDLL(None, use_errno=True), "renameat2", None)
        source_path, target_path = (os.fsencode(uri.getPath()) for uri in uris)
        if (
            renameat2
            and renameat2(AT_FDCWD, source_path, AT_FDCWD, target_path, RENAME_EXCHANGE)
            == 0
        ):
            return True
        if (
            renameat2
            and (error_code := ctypes.get_errno()) not in EXCHANGE_UNSUPPORTED_ERRNOS
        ):
            raise OSError(
                error_code, os.strerror(error_code), self.path, None, other.path
            )
        return False

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_location(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode("utf-8"))

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_file = self.child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.rename(name)


class TemporaryFolder(Folder):
    """A randomly named directory that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class OutputFolderTracker:
    """Track the directories written by a job run, so that its cleanup only deletes its own output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: set[str] = set()

    def add(self, paths: Iterable[str]) -> None:
        self._paths.update(paths)

    def remove_among(self, candidate_paths: list[str]) -> list[str]:
        """Delete the `candidate_paths` written by this run and return the rest."""
        for path in self._paths.intersection(candidate_paths):
            folder = Folder(self._spark, path)
            if not folder._files.delete(folder._location, True):
                raise OSError(f"cannot remove {path}")
        return [path for path in candidate_paths if path not in self._paths]
