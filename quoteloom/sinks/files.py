"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """File operations relative to a base location. Files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries in ``folder`` that start with ``prefix``."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def sizes(self, folder: str, suffix: str) -> list[int]:
        """Return the size in bytes of each file in ``folder`` whose name ends with ``suffix``."""
        entries = self._system.listStatus(self._path(folder))
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(suffix)
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(f"{self.location}/{target}")
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {self.location}/{source} to {target}")

    def _path(self, path: str):
        return self._new_path(f"{self.location}/{path}")
