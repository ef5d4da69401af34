"""Atomic, versioned commits for Spark output.

Spark's overwrite mode deletes existing files before writing new ones, so an interrupted job loses
the table. Here each write goes to a new directory and becomes visible only when a small, numbered
JSON commit record referencing that directory is renamed into place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LATEST_VERSION_FILE = "latest"


class NotStoredError(LookupError):
    """Raised when a requested table or model has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has concurrently committed the same table or model."""


def record_file(version: int) -> str:
    """Return the relative path of a version's commit record."""
    return f"versions/{version:08d}.json"


class VersionedFolder:
    """A directory on any Hadoop file system containing ``data/<id>`` and ``versions/<n>.json``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()
        self.root = root

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, regardless of how ``root`` was specified."""
        return self._files.makeQualified(self._hadoop_path(self.root)).toString()

    def path(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the root directory."""
        return f"{self.root}/{relative_path}"

    def new_data_folder(self) -> str:
        """Return a unique relative path for a new data directory."""
        data_dir = f"data/{uuid.uuid4().hex}"
        self._made.add(data_dir)
        return data_dir

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a relative glob pattern."""
        entries = self._files.globStatus(self._inside(pattern)) or []
        return [entry.getPath().getName() for entry in entries]

    def has_record(self, version: int) -> bool:
        """Return whether ``version`` has been committed and has not expired."""
        return self._files.exists(self._inside(record_file(version)))

    def latest_version(self) -> int:
        """Return the latest committed version number (starting at 1), or 0 if there is none.

        A pointer file avoids listing all versions. It may be stale, so the commit records are the
        source of truth.
        """
        version = self.bookmark(_LATEST_VERSION_FILE)
        if not (version and self.has_record(version)):
            versions = (
                int(name.removesuffix(".json"))
                for name in self.names("versions/*.json")
            )
            version = max(versions, default=0)
        while self.has_record(version + 1):
            version += 1
        return version

    def record(self, version: int) -> dict:
        """Read the commit record for ``version``."""
        return json.loads(self._read(record_file(version)))

    def publish(self, version: int, record: dict) -> None:
        """Atomically commit ``record`` as ``version``."""
        temp_path = f"versions/{uuid.uuid4().hex}.draft"
        final_path = record_file(version)
        self._write(temp_path, json.dumps(record))
        is_newer = self.latest_version() < version
        if not (
            is_newer
            and self._files.rename(self._inside(temp_path), self._inside(final_path))
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self.root} already exists"
            )
        self._made.add(final_path)
        self.set_bookmark(_LATEST_VERSION_FILE, version)

    def bookmark(self, name: str) -> int:
        """Return the version in pointer file ``name``, or 0 if it is missing or being rewritten."""
        path = f"versions/{name}"
        try:
            return (
                int(self._read(path)) if self._files.exists(self._inside(path)) else 0
            )
        except (Py4JJavaError, ValueError):
            return 0

    def set_bookmark(self, name: str, version: int) -> None:
        """Write ``version`` to the pointer file ``name``."""
        self._write(f"versions/{name}", str(version))

    def discard_own(self, retained_paths: Collection[str]) -> None:
        """Delete directories and records created by this instance, except ``retained_paths``."""
        for relative_path in sorted(self._made.difference(retained_paths)):
            self._files.delete(self._inside(relative_path), True)
            self._made.remove(relative_path)

    def _inside(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))

    def _read(self, relative_path: str) -> str:
        stream = self._files.open(self._inside(relative_path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def _write(self, relative_path: str, text: str) -> None:
        stream = self._files.create(self._inside(relative_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
