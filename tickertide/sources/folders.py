"""Folder helpers for any file system Spark can access. They handle only paths and small metadata files, never data."""

import re
from dataclasses import dataclass, field

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def open_store(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for tasks that access files directly."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", qualified_path, re.DOTALL
    ).groups()
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return fs, root.rstrip("/") + path


@dataclass(frozen=True)
class Folder:
    """A folder path, which may not exist yet."""

    spark: SparkSession = field(repr=False)
    path: str

    def _locate(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        fs, hadoop_path = self._locate()
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def write_note(self, name: str, text: str = "") -> None:
        fs, hadoop_path = self.child(name)._locate()
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        fs, hadoop_path = self.child(name)._locate()
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_own(self, name: str) -> "OwnFolder":
        """Create a new subfolder owned by this run. Only folders created this way can be deleted."""
        folder = OwnFolder(self.spark, self.child(name).path)
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.create()
        return folder

    def make_temporary(self, name: str) -> "OwnFolder":
        """Create a new subfolder that is deleted when the application exits."""
        folder = self.make_own(name)
        fs, hadoop_path = folder._locate()
        fs.deleteOnExit(hadoop_path)
        return folder


class OwnFolder(Folder):
    """A folder created by the current run."""

    def remove(self) -> None:
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
