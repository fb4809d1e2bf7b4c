"""Small-file I/O through the Hadoop FileSystem API, which works on any storage Spark supports."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on any Hadoop file system. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> "Folder":
        """Return this directory with a fully qualified path, including the scheme."""
        fs, path = self._locate()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        """Move the directory to ``target``, which must not already exist."""
        (fs, path), (_, destination) = self._locate(), target._locate()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(target.path)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        fs, path = self._locate()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def create_text(self, name: str, content: str) -> None:
        """Create a small UTF-8 text file. See ``create_bytes``."""
        self.create_bytes(name, content.encode())

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        fs, path = (self / name)._locate()
        _, temp_path = self.new_child("_pending")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(path.toString())

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A directory created and populated by this run. A run may only delete directories it owns."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._locate()
        fs.delete(path, True)
