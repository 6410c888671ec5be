"""File operations used by the tables, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._locate(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def names(self, subdir: str = "") -> list[str]:
        """List the entries of this directory or ``subdir``, or return [] if it does not exist."""
        if not self.has(subdir):
            return []
        entries = self._system.listStatus(self._locate(subdir))
        return [entry.getPath().getName() for entry in entries]

    def partition_columns(self) -> list[str]:
        """Infer partition columns from the first ``column=value`` directory at each level."""
        columns, current_dir = [], self._locate("")
        while matches := self._system.globStatus(self._hadoop_path(current_dir, "*=*")):
            current_dir = matches[0].getPath()
            columns.append(current_dir.getName().partition("=")[0])
        return columns

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job.")
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Callers should only delete what they wrote."""
        self._system.delete(self._locate(name), True)
