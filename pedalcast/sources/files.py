"""Small-file I/O on any Hadoop-compatible file system that Spark is configured to use."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFolder:
    """An append-only folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden files and subfolders, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if ``name`` already exists."""
        staging_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._publish(staging_path, name)

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to populate a staging folder that Spark readers ignore, then rename it to ``name``."""
        staging_path = self._child(f"_draft-{uuid.uuid4().hex}")
        write_fn(staging_path.toString())
        self._publish(staging_path, name)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def _publish(self, staging_path, name: str) -> None:
        if self.has(name) or not self._files.rename(staging_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has published {self._child(name)} first."
            )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
