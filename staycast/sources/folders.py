"""Non-destructive directory operations on any file system that Spark is configured for."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        hadoop_path = self._hadoop_path(self.path)
        if not self._files.exists(hadoop_path):
            return []
        entries = self._files.listStatus(hadoop_path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
