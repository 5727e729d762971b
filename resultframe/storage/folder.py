"""Basic file operations on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through Spark's Hadoop configuration, so HDFS and object stores share one interface."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def full_path(self) -> str:
        return self._files.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._resolve("")).isDirectory()

    def size(self) -> int:
        return self._files.getContentSummary(self._resolve("")).getLength()

    def names_in(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> None:
        """Write ``text`` to ``temp_name`` and rename it to ``name``, so readers never see a partial file."""
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            raise FileExistsError(self.path_of(name))

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries that the caller created."""
        if not name:
            raise ValueError("the folder itself is never removed")
        self._files.delete(self._resolve(name), True)

    def remove_at_exit(self) -> None:
        """Delete this directory when the application exits. Use only on directories that the caller created."""
        self._files.deleteOnExit(self._resolve(""))

    def _resolve(self, name: str):
        return self._hadoop_path(self.path_of(name))


def require_folder(spark: SparkSession, path: str) -> str:
    """Return ``path``, failing fast with ``FileNotFoundError`` if it does not exist."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"input location not found: {path}")
    return str(path)
