"""Directory operations and atomic writes on any file system that Spark supports.

Like a streaming checkpoint, :meth:`Folder.publish` requires a file system with atomic directory renames.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Versions use Hive-style partition names, so a multi-version read can identify each row's version.
VERSION_COLUMN = "written_as"
_VERSION_NAME = re.compile(rf"{VERSION_COLUMN}=v(\d+)-(.+)")
_PATH_SEPARATOR = "\0\0"


@dataclass(frozen=True)
class Folder:
    """A directory path, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def is_on_local_disk(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark, or an empty list if the directory is missing."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else None
        )
        return [
            name
            for name in self._last_parts(statuses, 1)
            if not name.startswith(("_", "."))
        ]

    def parquet_files(self) -> list[str]:
        """Return the Parquet files in the immediate subdirectories as sorted ``SUBDIR/FILE`` paths."""
        return self._last_parts(
            self._file_system.globStatus((self / "[^_.]*/*.parquet")._hadoop_path), 2
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist, creating parent directories as needed."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Write a new subdirectory atomically using ``write_fn``.

        Returns False without calling ``write_fn`` if the subdirectory already exists. An interrupted write
        leaves only a ``_pending`` directory, which Spark's readers skip.
        """
        target = self / name
        if target.exists():
            return False
        pending = self / f"_pending-{uuid.uuid4().hex}"
        write_fn(pending.path)
        pending.move_to(target)
        return True

    def _last_parts(self, statuses, num_components: int) -> list[str]:
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string, because fetching them individually costs a millisecond each.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString(_PATH_SEPARATOR)
        return sorted(
            "/".join(path.split("/")[-num_components:])
            for path in listing.split(_PATH_SEPARATOR)
        )

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class TemporaryFolder(Folder):
    """A uniquely named subdirectory. This is the only kind of directory that is ever deleted."""

    def __init__(self, parent: Folder, purpose: str):
        super().__init__(parent.spark, (parent / f"{purpose}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


@dataclass(frozen=True, order=True)
class Version:
    """A committed version directory in a :class:`VersionStore`."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionStore:
    """An append-only, single-writer store of immutable, sequentially numbered subdirectories."""

    folder: Folder

    def all(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        matches = filter(None, map(_VERSION_NAME.fullmatch, self.folder.names()))
        return sorted(
            Version(int(match[1]), match[2], (self.folder / match[0]).path)
            for match in matches
        )

    def add(
        self,
        label: str,
        write_fn: Callable[[str], None],
        versions: Sequence[Version] | None = None,
    ) -> Version:
        """Write the next version atomically using ``write_fn``. Pass existing ``versions`` to skip a directory listing."""
        number = (
            max(
                (
                    version.number
                    for version in (self.all() if versions is None else versions)
                ),
                default=0,
            )
            + 1
        )
        name = f"{VERSION_COLUMN}=v{number:010d}-{label}"
        if not self.folder.publish(name, write_fn):
            raise OSError(
                f"another writer added version {number} to {self.folder.path}"
            )
        return Version(number, label, (self.folder / name).path)
