"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """File metadata, with the path relative to the listed directory."""

    path: str
    size: int
    modified_ms: int


class Location:
    """A file or directory on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, matching how Spark reports file paths."""
        uri = self._file_system.makeQualified(self._path).toUri()
        authority = f"//{uri.getRawAuthority()}" if uri.getRawAuthority() else ""
        return f"{uri.getScheme()}:{authority}{uri.getRawPath()}".rstrip("/")

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files(self) -> Iterator[ListedFile]:
        """Recursively list all files under this directory, including hidden files."""
        pending_dirs = [("", self._path)]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for status in self._file_system.listStatus(directory):
                path = status.getPath()
                if status.isDirectory():
                    pending_dirs.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield ListedFile(
                        prefix + path.getName(),
                        status.getLen(),
                        status.getModificationTime(),
                    )

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def copy_to(self, target: "Location") -> None:
        conf = self._file_system.getConf()
        self._hadoop.FileUtil.copy(
            self._file_system,
            self._path,
            target._file_system,
            target._path,
            False,
            conf,
        )

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._file_system.create(self._path).close()

    def move_to(self, target: "Location") -> None:
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")


class ManagedDirectory(Location):
    """A directory created by this process, and therefore the only kind it is allowed to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create_folder()
        self.path = path

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


class MarkerStore:
    """A persistent set of names, stored as empty marker files so that each addition is atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def items(self) -> set[str]:
        return set(Location(self._spark, self._folder).children())

    def add(self, item: str) -> None:
        Location(self._spark, f"{self._folder}/{item}").touch()
