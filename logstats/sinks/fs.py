"""Existence checks and removal on the cluster file system.

Spark's public Python API has no call to test for or remove a path, so this
adapter goes through the session's JVM to Hadoop's ``FileSystem``, which
resolves every scheme the cluster is configured for (HDFS, object stores,
local files). It is the only module that touches the JVM directly; a Spark
Connect session has no JVM gateway, so these calls need a classic session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove ``path`` and everything under it. Callers pass only paths they
    created themselves in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files directly in ``folder`` (no ``_`` or ``.`` files)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, with the folders above it; fails if it exists."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, with the folders above it; fails if it exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def count_files(spark: SparkSession, folders: list[str]) -> list[int]:
    """How many data files lie directly in each folder."""
    return [len(list_data_files(spark, folder)) for folder in folders]


def file_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """``(path, length, modification time)`` of each file, to tell whether a
    table's files changed."""
    out = []
    for path in sorted(paths):
        fs, p = _fs_and_path(spark, path)
        status = fs.getFileStatus(p)
        out.append((path, int(status.getLen()), int(status.getModificationTime())))
    return tuple(out)


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Give ``source`` the name ``target``; False if that name is taken.

    One step on HDFS and local disks, so readers see all of it or nothing.
    """
    fs, p = _fs_and_path(spark, source)
    to = spark._jvm.org.apache.hadoop.fs.Path(target)
    return not fs.exists(to) and bool(fs.rename(p, to))
