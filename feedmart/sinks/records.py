"""Small JSON records beside a table, read and written without a Spark job."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class RecordFolder:
    """Named records in one folder, in the order of their names.

    A record is written under a hidden name and then renamed, so it appears
    whole or not at all.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def names(self) -> list[str]:
        """Names of all files and folders but hidden ones; none if the folder is absent."""
        if not self._fs.exists(self._folder):
            return []
        found = (entry.getPath().getName() for entry in self._fs.listStatus(self._folder))
        return sorted(name for name in found if name[0] not in "._")

    def read(self, name: str) -> dict:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, name: str, record: dict) -> None:
        hidden = self._child(f".{name}.tmp")
        stream = self._fs.create(hidden, True)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()
        if not self._fs.rename(hidden, self._child(name)):
            raise OSError(f"cannot write {name} in {self.path}")

    def delete(self, name: str) -> None:
        self._fs.delete(self._child(name), True)
