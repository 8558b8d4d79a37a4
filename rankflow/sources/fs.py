"""Small file-system helpers over Hadoop's FileSystem API.

Paths may be on any file system Spark can reach (HDFS, object stores, local
files), so these go through the session's Hadoop configuration rather than
Python's ``os`` module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def stream_source(spark: SparkSession, table: str) -> tuple[str, str]:
    """The folder to stream a Parquet table from, and the pattern of its file names.

    A table may be one file or, as Spark writes it, a folder of files.  Spark
    streams only folders, so a single file is picked out of its parent by name.
    """
    fs, p = _fs_and_path(spark, table)
    if fs.getFileStatus(p).isDirectory():
        return table, "*.parquet"
    parent, _, name = table.rstrip("/").rpartition("/")
    return parent, name


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Qualified paths of the data files in ``path``, in name order."""
    fs, p = _fs_and_path(spark, path)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or a report line), replacing it."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
