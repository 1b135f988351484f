"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._target = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._target)

    def is_file(self) -> bool:
        return self._fs.isFile(self._target)

    def children(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._target) if self.exists() else []
        if not statuses:
            return []
        # Fetch all paths as one string, "{dir/a,dir/b}", to avoid three JVM calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent_dir = paths[0].toString().rpartition("/")[0]
        return f",{joined_paths[1:-1]}".split(f",{parent_dir}/")[1:]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._target)

    def rename_to(self, destination: HadoopPath) -> None:
        if not self._fs.rename(self._target, destination._target):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def remove(self) -> None:
        self._fs.delete(self._target, True)

    def write_json(self, value: Any) -> None:
        """Write a small value as JSON to a new file."""
        with closing(self._fs.create(self._target, False)) as stream:
            stream.write(bytearray(json.dumps(value, indent=2), "utf-8"))

    def read_json(self) -> Any:
        with closing(self._fs.open(self._target)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
