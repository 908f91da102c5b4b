"""Small file-system calls through Hadoop's FileSystem API, so that the same
code works on local disk, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of a file, or of all files under a folder."""
    fs, hpath = _fs_and_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (a marker or pointer)."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that is either absent or whole.  Fails if there
    is one already."""
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_text(spark, unfinished, text)
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(unfinished), hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
