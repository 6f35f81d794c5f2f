"""Small state file I/O and directory operations on any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = self._hadoop("fs.Path")(self._location)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)
        if self._files.getClass().getSimpleName().endswith("LocalFileSystem"):
            # A checksum sidecar file would make overwrites non-atomic and prevent manual edits.
            self._files = self._hadoop("fs.RawLocalFileSystem")()
            self._files.initialize(self._files.getUri(), self._settings)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child._location = f"{self._location}/{name}"
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the non-hidden entries in this directory."""
        return sorted(name for name, _status in self._entries())

    def any_name(self) -> str | None:
        """Return one of :meth:`names`, if any, without listing the whole directory."""
        return next((name for name, _status in self._entries()), None)

    def listing(self) -> tuple[dict[str, int], list[str]]:
        """List this directory's files with sizes in bytes, and its direct subdirectories."""
        entries = dict(self._entries())
        sizes = {
            name: entry.getLen() for name, entry in entries.items() if entry.isFile()
        }
        return sizes, sorted(entries.keys() - sizes.keys())

    def read_text(self) -> str | None:
        """Return the contents of this file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` as UTF-8 using :meth:`write_bytes`."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Overwrite this file atomically, so that a crash leaves the previous contents readable."""
        temp_path = self._hadoop("fs.Path")(
            self._path.getParent(), f"_draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"Cannot move {self} onto {target}")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def move_files(self, names: Iterable[str], target_dir: StoragePath) -> None:
        """Move the named files into ``target_dir``, skipping those that already exist there."""
        self._files.mkdirs(target_dir._path)
        for name in names:
            source = self / name
            destination = target_dir / name
            if not destination.exists() and not self._files.rename(
                source._path, destination._path
            ):
                raise OSError(f"Could not move {source} to {target_dir}")

    def new_child(self, prefix: str) -> OwnedPath:
        """Return a unique child path whose name starts with ``prefix``."""
        return OwnedPath(self._spark, f"{self}/{prefix}-{uuid4().hex}")

    def create(self, text: str) -> OwnedPath:
        """Write this file, which must not exist yet."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self.write_text(text)
        return OwnedPath(self._spark, self._location)

    def _entries(self) -> Iterator[tuple[str, Any]]:
        """Yield the name and status of each directory entry that Spark does not treat as hidden."""
        if not self.exists():
            return
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status

    def _rename_over(self, temp_path: Any) -> None:
        """Rename over an existing file, which HDFS only supports through ``FileContext``."""
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        target = self._files.makeQualified(self._path)
        context = self._hadoop("fs.FileContext").getFileContext(
            target.toUri(), self._settings
        )
        context.rename(self._files.makeQualified(temp_path), target, options)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._spark.sparkContext._jvm, f"org.apache.hadoop.{class_name}")


class OwnedPath(StoragePath):
    """A path created by the current run. Only these paths can be deleted."""

    def remove(self) -> None:
        """Delete this file or directory recursively."""
        self._files.delete(self._path, True)
