"""Versioned Parquet tables with atomic publication.

A table is a folder of numbered versions ``v=00000001``, ``v=00000002``, ... Each version is written by one
Spark job; Spark's commit protocol writes ``_SUCCESS`` only after every file of the job is in place, so a
version counts as published only once that marker exists. Readers always open the newest published version:
they see the old table or the new one, never a mix, and a job that dies half-way leaves an unpublished
folder that readers ignore and later writers skip. Nothing is ever overwritten in place.

File-system calls go through Hadoop's FileSystem API, so the same code works on HDFS, S3 and local disks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_VERSION = re.compile(r"^v=(\d+)(?:\.a(\w+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files of a table, a folder or a single file: what identifies each, and its path."""
    fs, p = _fs(spark, path)
    found = fs.listStatus(p) if fs.exists(p) else []
    return {f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}": s.getPath().toString()
            for s in found if s.getPath().getName()[0] not in "._"}


def source_state(spark: SparkSession, path: str) -> str:
    """Names what is derived from a table as it is now: another name as soon as a file is added, changed or removed."""
    return hashlib.sha1(repr((path, sorted(data_files(spark, path)))).encode()).hexdigest()[:16]


def source_key(spark: SparkSession, path: str) -> str:
    """Names a stored table by its path and its oldest file.

    It stays the same as files are added, and changes when the table is replaced by another one.
    """
    fs, p = _fs(spark, path)
    files = [(s.getModificationTime(), s.getPath().getName(), s.getLen()) for s in fs.listStatus(p)
             if s.getPath().getName()[0] not in "._"] if fs.exists(p) else []
    return hashlib.sha1(repr((path, min(files, default=None))).encode()).hexdigest()[:16]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


class VersionedTable:
    """A folder of immutable table versions; the newest committed one is the current table."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt

    def _folders(self) -> dict[int, list[str]]:
        """Version number to its attempt folders (each attempt has a suffix of its own)."""
        out: dict[int, list[str]] = {}
        for name in list_children(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                out.setdefault(int(m.group(1)), []).append(name)
        return out

    def _committed_folder(self, names: list[str]) -> str | None:
        for name in sorted(names):
            if is_committed(self.spark, f"{self.path}/{name}"):
                return f"{self.path}/{name}"
        return None

    def version_path(self, version: int) -> str:
        """Folder of a committed version."""
        found = self._committed_folder(self._folders().get(version, []))
        if found is None:
            raise FileNotFoundError(f"version {version} of {self.path} is not committed")
        return found

    def committed_versions(self) -> list[int]:
        return sorted(v for v, names in self._folders().items() if self._committed_folder(names))

    def has(self, version: int) -> bool:
        return self._committed_folder(self._folders().get(version, [])) is not None

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest one with a number below ``before``."""
        for version, names in sorted(self._folders().items(), reverse=True):
            if (before is None or version < before) and self._committed_folder(names):
                return version
        return None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the newest committed one."""
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.format(self.fmt).load(self.version_path(v))

    def _claim(self) -> int:
        """The next free version number, taken by creating its marker file."""
        claims = f"{self.path}/_claims"
        version = max([0, *self._folders(), *map(int, list_children(self.spark, claims))]) + 1
        while True:
            fs, marker = _fs(self.spark, f"{claims}/{version}")
            if fs.createNewFile(marker):
                return version
            version += 1

    def write(self, df: DataFrame, version: int | None = None,
              configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        Without ``version`` the number is one past every existing version, committed or not, and is claimed
        first, so that two jobs never share it. With ``version`` (for example a streaming batch id) the write is
        idempotent: an already committed version is left as it is. Every attempt writes to a folder of its own.
        """
        if version is None:
            version = self._claim()
        elif self._committed_folder(self._folders().get(version, [])):
            return version
        name = f"v={version:08d}.a{uuid.uuid4().hex}"
        writer = df.write.format(self.fmt)
        if configure is not None:
            writer = configure(writer)
        writer.mode("errorifexists").save(f"{self.path}/{name}")
        return version
