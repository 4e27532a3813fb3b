"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with slashes, leaving a URI scheme intact."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystems:
    """Wrapper around the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        fs, hadoop_path = self.locate(path)
        return fs.isFile(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return len(fs.globStatus(hadoop_path) or []) > 0

    def matching(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def chunks(self, path: str, chunk_size: int = 4096) -> Iterator[bytes]:
        """Lazily read a file's bytes in chunks."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            while chunk := stream.readNBytes(chunk_size):
                yield bytes(chunk)
        finally:
            stream.close()

    def read_note(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        return b"".join(self.chunks(path)).decode() if self.exists(path) else None

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
