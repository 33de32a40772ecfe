"""Listing and publishing of small files in whatever store Spark writes to.

Tables are written by Spark. But which of their folders count is decided by listings and
by small files that appear whole or not at all.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """Files below ``root``, a path in any store that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self.root = self._path(root)
        self._fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts):
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def names(self, pattern: str) -> list[str]:
        """Paths below the root that match ``pattern``, relative to the pattern's first folder."""
        depth = pattern.count("/")
        found = self._fs.globStatus(self._path(self.root, pattern)) or []
        return sorted("/".join(status.getPath().toString().split("/")[-depth:]) for status in found)

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(self.root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a file that appears whole or not at all, and never replaces another."""
        draft = self._path(self.root, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        final = self._path(self.root, name)
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another load was stored first: {name}")

    def manifest(self, empty: dict) -> tuple[int, dict]:
        """Number and content of the newest manifest, which lists the parts that count; 0 and ``empty`` without one."""
        versions = [name for name in self.names("manifest/*") if name.endswith(".json")]
        return (int(versions[-1][:-5]), json.loads(self.read(f"manifest/{versions[-1]}"))) if versions else (0, empty)

    def commit(self, version: int, content: dict) -> None:
        """Make ``content`` the manifest after number ``version``; fails if another one came first."""
        self.publish(f"manifest/{version + 1:08d}.json", json.dumps(content, indent=0))
