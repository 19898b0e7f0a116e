"""File operations on any Hadoop-compatible storage; the path's URI scheme selects the file system."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from gatetally.session import runs_on_one_machine

_FILTER_FILESYSTEM_CLASS = "org.apache.hadoop.fs.FilterFileSystem"


class FileInfo(NamedTuple):
    """Metadata for one entry in a folder listing."""

    path: str
    name: str
    is_folder: bool
    size_bytes: int
    modified_ms: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Unwrap local file systems to avoid writing a checksum file next to every output file.
        while self._fs.getUri().getScheme() == "file" and is_instance_of(
            self._gateway, self._fs, _FILTER_FILESYSTEM_CLASS
        ):
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def resolved(self, path: str) -> str:
        """Resolve an existing path. A path under a mount table resolves to the underlying file system."""
        return self._fs.resolvePath(self._path(path)).toString()

    def entries(self, folder: str) -> list[FileInfo]:
        """List a folder's direct children, sorted by name. Return an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        return sorted(map(_to_file_info, self._fs.listStatus(self._path(folder))))

    def last_match(self, pattern: str) -> FileInfo | None:
        """Return the last glob match by name, without transferring the other matches from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return _to_file_info(statuses[-1]) if statuses else None

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_bytes(self, path: str, num_bytes: int | None = None) -> bytes:
        """Read a small file in full, or the first ``num_bytes`` bytes of any file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(
                stream.readAllBytes()
                if num_bytes is None
                else stream.readNBytes(num_bytes)
            )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file or folder to its final path, failing if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def can_concatenate(self, folder: str) -> bool:
        """Check for in-place concatenation. False for mounted disks on a cluster: the driver would copy all output."""
        if self._fs.getUri().getScheme() == "file":
            return runs_on_one_machine(self._spark)
        return self._fs.hasPathCapability(
            self._path(folder), "fs.capability.paths.concat"
        )

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is not on a mounted disk."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def concatenate(self, part_paths: Sequence[str], target: str) -> None:
        """Concatenate files into a new file in the same folder, using the file system's concat operation."""
        sources = self._gateway.new_array(self._path, len(part_paths))
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        self.write_bytes(target, b"")
        self._fs.concat(self._path(target), sources)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary folder that is deleted when the ``with`` block exits."""
        folder = self._new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_own_folder(folder)

    def remove_own_folder(self, folder: str) -> None:
        """Recursively delete a folder. Use only for folders that this application created and named."""
        self._fs.delete(self._path(folder), True)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = self._fs.makeQualified(
            self._path(parent, f"{prefix}-{uuid4().hex}")
        ).toString()
        self.make_folder(folder)
        return folder


def _to_file_info(status) -> FileInfo:
    path = status.getPath()
    return FileInfo(
        path.toString(),
        path.getName(),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )
