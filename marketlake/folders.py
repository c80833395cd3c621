"""Small-file operations on shared storage, using Spark's Hadoop file systems and credentials."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(self._new_path(path))

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether `name` exists in this folder."""
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """List the names of a subfolder's direct children, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subfolder))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the absolute paths of subfolders that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._matches(pattern)
            if status.isDirectory()
        ]

    def hidden_subfolders(self) -> list[str]:
        """Recursively list the absolute paths of subfolders whose names start with `_` or `.`."""
        hidden_paths, parent_glob = [], ""
        while len(self._matches(f"{parent_glob}*")):
            hidden_paths += self.glob(f"{parent_glob}[_.]*")
            parent_glob += "*/"
        return hidden_paths

    def remove(self, subfolder: str) -> None:
        """Recursively delete a subfolder created by this run."""
        self._files.delete(self._child(subfolder), True)

    def make(self, subfolder: str) -> bool:
        """Create a subfolder. Return False if the path already exists."""
        if self.exists(subfolder):
            return False
        if not self._files.mkdirs(self._child(subfolder)):
            raise OSError(f"cannot make {self.path}/{subfolder}")
        return True

    def read(self, name: str) -> bytes | None:
        """Read a small file saved by `write`, or return None if it does not exist."""
        # Object stores replace a file in two steps, between which only the fully written `.draft` file exists.
        existing_name = next(filter(self.exists, (name, f"{name}.draft")), None)
        if existing_name is None:
            return None
        with closing(self._files.open(self._child(existing_name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a small file."""
        temp_path = self._child(f"{name}.draft")
        target_path = self._child(name)
        is_local = self.path.startswith("file:")
        # Use the raw local file system: Hadoop's checksum sidecar cannot be renamed atomically with the data file.
        fs = self._files.getRaw() if is_local else self._files
        with closing(fs.create(temp_path, True)) as stream:
            stream.write(content)
        if not is_local:
            overwrite = self._spark.sparkContext._gateway.new_array(
                self._hadoop.Options.Rename, 1
            )
            overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target_path, overwrite
            )
        elif not fs.rename(temp_path, target_path):
            raise OSError(f"cannot write {self.path}/{name}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark and Hadoop treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
