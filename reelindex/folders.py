"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

import hashlib
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so every node interprets it the same way."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._resolve(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last glob match, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._resolve(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def fingerprint(self, name: str) -> str:
        """Return a digest that changes when a file at or under ``name`` is added, removed or rewritten."""
        files = self._fs.listFiles(self._resolve(name), True)
        entries = []
        while files.hasNext():
            file = files.next()
            entries.append(
                (file.getPath().toString(), file.getLen(), file.getModificationTime())
            )
        return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only use this on directories the caller created."""
        self._fs.delete(self._resolve(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)


class Pointer:
    """A short string, stored in a directory and updated atomically, that points readers to the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> str | None:
        latest = self._folder.last_match("current-*")
        return self._folder.read_text(latest) if latest else None

    def move(self, text: str) -> None:
        self._folder.publish_text(
            f"current-{len(self._folder.matches('current-*')):06d}", text
        )
