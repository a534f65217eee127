"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop file system, which may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._matches("*")]

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        self.concatenate([], name, text.encode())

    def concatenate(
        self, sources: Iterable[str], name: str, prefix: bytes = b""
    ) -> None:
        """Atomically create a new file from `prefix` followed by a buffered copy of each source file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        output_stream = self._files.create(self._path(temp_name), False)
        try:
            output_stream.write(prefix)
            for source in sources:
                with closing(self._files.open(self._path(source))) as input_stream:
                    io_utils.copyBytes(input_stream, output_stream, COPY_BUFFER_BYTES)
        finally:
            output_stream.close()
        self.move(temp_name, name)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, raising if the destination already exists."""
        self._files.mkdirs(self._path(destination).getParent())
        if self.has(destination) or not self._files.rename(
            self._path(source), self._path(destination)
        ):
            raise FileExistsError(
                f"Another writer has created {self._root}/{destination}"
            )

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self._root)}/{pattern}")
            )
            or ()
        )

    def _path(self, name: str):
        return self._new_path(f"{self._root}/{name}")
