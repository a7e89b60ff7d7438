"""Read and write small metadata files through the Hadoop FileSystem API."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        root = self._hadoop.Path(location)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.location: str = self._root.toString()

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)

    def path(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by renaming a temp file. Raise FileExistsError if it exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        temp_path = self._child(temp_name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        try:
            is_renamed = not self.has(name) and self._fs.rename(
                temp_path, self._child(name)
            )
        except Py4JJavaError:
            if not self.has(name):
                raise
            is_renamed = False
        if not is_renamed:
            self.remove(temp_name)
            raise FileExistsError(self.path(name))

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory created by this run."""
        self._fs.delete(self._child(name), True)
