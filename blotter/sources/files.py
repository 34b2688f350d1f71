"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._system.globStatus(self._to_path(f"{escaped_path}/{pattern}")) or ()
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of this directory, or of a file or subdirectory in it."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._child(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._child(temp_name), False)) as file:
            file.write(text.encode())
        self.move(temp_name, name)

    def join_files(
        self, name: str, header: str, parts: Iterable[str], footer: str, separator: str
    ) -> None:
        """Stream `parts` into a single file, writing their shared `header` and `footer` only once."""
        offset = len(header.encode())
        wrapper_size = len((header + footer).encode())
        non_empty_parts = (
            (part, size)
            for part in parts
            if (size := self.size(part) - wrapper_size) > 0
        )
        with closing(self._system.create(self._child(name), False)) as file:
            file.write(header.encode())
            for i, (part, size) in enumerate(non_empty_parts):
                if i:
                    file.write(separator.encode())
                with closing(self._system.open(self._child(part))) as source:
                    self._jvm.org.apache.commons.io.IOUtils.copyLarge(
                        source, file, offset, size
                    )
            file.write(footer.encode())

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._child(name))

    def move(self, source: str, target: str) -> None:
        """Move a file or subdirectory within this directory."""
        if not self._system.rename(self._child(source), self._child(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")
