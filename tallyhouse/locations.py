"""File system operations used by the jobs, for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def sibling(self, name: str) -> Location:
        """Return the location of ``name`` in the same parent directory."""
        parent = self._fs.makeQualified(self._hadoop_path).getParent()
        return Location(self.spark, f"{parent.toString().rstrip('/')}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )

    def content(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this location."""
        summary = self._fs.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def modified_ms(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def set_modified_ms(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._hadoop_path, epoch_ms, -1)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file; fails if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_unless_taken(self, target: Location) -> bool:
        """Atomically rename to ``target``. If it already exists, change nothing and return False.

        ``FileSystem.rename`` would overwrite a local file or move into an existing directory, so
        this uses ``FileContext`` where the file system supports it, as Spark does for its own logs.
        """
        context = self._file_context()
        if context is None:
            if target.exists():
                return False
            if not self._fs.rename(self._hadoop_path, target._hadoop_path):
                raise OSError(f"cannot rename {self.path} to {target.path}")
            return True
        gateway = self.spark.sparkContext._gateway
        rename_option_cls = getattr(gateway.jvm, "org.apache.hadoop.fs.Options$Rename")
        no_overwrite = gateway.new_array(rename_option_cls, 0)
        try:
            context.rename(self._hadoop_path, target._hadoop_path, no_overwrite)
        except Py4JJavaError:
            if target.exists() and self.exists():
                return False
            raise
        return True

    def remove(self) -> None:
        """Delete recursively. Only use on locations that the caller created in this run."""
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Delete when the application exits. Only use on locations that the caller just created."""
        self._fs.deleteOnExit(self._hadoop_path)

    def _file_context(self):
        uri, conf = self._fs.getUri(), self._fs.getConf()
        if conf.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl") is None:
            return None
        file_context_cls = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileContext")
        return file_context_cls.getFileContext(uri, conf)
