"""Small file operations on the cluster file system.

Publishing uses the Hadoop FileSystem of the target path, so the same
code works on HDFS, object stores and local disk: data is written under
a staging name, and a single rename (or the creation of a small pointer
file) makes it visible.  Nothing here deletes data.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move ``src`` to ``dst``; False when ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        return False
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through a staging name, then rename it.

    Of several writers of one path, one succeeds; the others get a
    FileExistsError.
    """
    staging = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, p = _fs(spark, staging)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    _, final = _fs(spark, path)
    if fs.exists(final) or not fs.rename(p, final) or fs.exists(p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


#: The folder name that stands for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_value(folder: str) -> str | None:
    """The value in a partition folder's name (``column=value``), unescaped."""
    value = folder.rstrip("/").rsplit("/", 1)[-1].split("=", 1)[1]
    return None if value == NULL_PARTITION else unquote(value)


class VersionedTable:
    """A table whose readers see one complete version at a time.

    Each version is written to its own folder; a new pointer file named
    with an increasing number then makes it current.  Creating a file
    under a new name is atomic, so a reader sees either the previous
    version or the whole new one, and a failed run leaves the current
    version untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointers(self) -> list[int]:
        names = list_names(self.spark, f"{self.root}/_versions")
        return sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json") and n[: -len(".json")].isdigit())

    def latest(self) -> int:
        """Number of the current version; 0 before the first."""
        return max(self._pointers(), default=0)

    def entry(self, number: int) -> dict | None:
        return read_json(self.spark, f"{self.root}/_versions/{number:012d}.json") if number else None

    def current(self) -> dict | None:
        return self.entry(self.latest())

    def new_version_dir(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def commit(self, entry: dict, after: int | None = None) -> None:
        """Make ``entry`` the current version.

        An entry derived from an earlier version names it in ``after``; if
        another writer has committed since, FileExistsError is raised and
        nothing changes.
        """
        number = (self.latest() if after is None else after) + 1
        write_json(self.spark, f"{self.root}/_versions/{number:012d}.json", entry)
