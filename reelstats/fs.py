"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path the cluster can reach (HDFS, object stores, local),
and are used only for markers and listings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file holding ``text``."""
    hpath, fs = _path_and_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty if it does not exist)."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def modified(spark: SparkSession, path: str) -> int:
    """When the newest file at or directly under ``path`` was written, in milliseconds."""
    hpath, fs = _path_and_fs(spark, path)
    return max([fs.getFileStatus(hpath).getModificationTime(), *(s.getModificationTime() for s in fs.listStatus(hpath))])


def rename(spark: SparkSession, path: str, name: str) -> None:
    """Give a file another name in its folder."""
    hpath, fs = _path_and_fs(spark, path)
    if not fs.rename(hpath, hpath.getParent().suffix(f"/{name}")):
        raise OSError(f"cannot rename {path} to {name}")
