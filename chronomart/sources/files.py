"""Small-file I/O and directory listings, using the Hadoop file system that Spark resolves for a path."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def location(self, name: str) -> str:
        """Return the fully qualified URI, for callers that do not know Spark's default file system."""
        return self._files.makeQualified(self._at(name)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith((".", "_")))

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises FileExistsError if `new_name` already exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises FileExistsError if `name` already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
