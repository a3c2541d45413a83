"""File system operations missing from the DataFrame API, for any URI that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Matches Spark output: data files, partition directories, markers, checksums and staging output.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


class Folder:
    """A directory on the Hadoop file system resolved from ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at("").getFileSystem(hadoop_conf)

    def _at(self, child: str):
        return self._new_path(f"{self._path}/{child}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def encoded_uri(self) -> str:
        """Return the percent-encoded URI, as expected by libraries other than Spark."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at(""))

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create the directory, which must not already exist, and delete it on exit."""
        if self.holds(""):
            raise FileExistsError(f"{self._path} exists already")
        self.create()
        try:
            yield
        finally:
            self._files.delete(self._at(""), True)

    def move_to(self, path: str) -> None:
        """Move a newly written directory to its final ``path``, which must not already exist."""
        target = self._new_path(path)
        self._files.mkdirs(self._files.makeQualified(target).getParent())
        if self._files.exists(target) or not self._files.rename(self._at(""), target):
            raise OSError(f"Could not move {self._path} to {path}")

    def holds(self, child: str) -> bool:
        """Return whether a file or directory exists at the relative path ``child``."""
        return self._files.exists(self._at(child))

    def names(self, child: str = "") -> Iterator[str]:
        """List entry names in this directory or its subdirectory ``child``, non-recursively."""
        return (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(child))
        )

    def any_data_file(self, child: str) -> str | None:
        """Return the relative path of any file in ``child``, ignoring hidden and marker files."""
        return next(
            (f"{child}/{name}" for name in self.names(child) if name[0] not in "._"),
            None,
        )

    def require_only_output(self) -> None:
        """Raise ``FileExistsError`` if overwriting the directory would delete unrelated files."""
        for name in self.names() if self.holds("") else ():
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"Not replacing {self._path}: {name} is no output of a job"
                )

    def note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if (
            not self.holds(name)
            or not self._files.getFileStatus(self._at(name)).getLen()
        ):
            return ""
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._files.create(self._at(name), True)) as stream:
            stream.write(content, 0, len(content))
