"""Path utilities for any file system Spark is configured to use: HDFS, an object store or local disk."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path accessible to all executors. Intended for listings and small metadata files, not bulk data I/O."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def read_text(self) -> str:
        """Read this file as UTF-8 text. Use only for small files."""
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Create this file by renaming a temporary file, to avoid partial writes. Return False if it already exists."""
        filesystem, path = self._resolve()
        _, temp_path = SharedPath(
            self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft"
        )._resolve()
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not filesystem.exists(path) and filesystem.rename(temp_path, path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder to ``target``, which must not exist yet."""
        (filesystem, path), (_, target_path) = self._resolve(), target._resolve()
        if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
