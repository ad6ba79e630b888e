"""File-system calls through Hadoop's FileSystem API, so paths may be local, HDFS or object stores.

Only metadata operations live here (exists, list, rename, delete); data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystemError(RuntimeError):
    """A rename or delete that the file system refused."""


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True if the folder holds at least one visible file, at any depth."""
    if not exists(spark, path):
        return False
    it = _fs(spark, path).listFiles(_path(spark, path), True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def data_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """(number of visible files, their total size in bytes) under a folder, at any depth."""
    if not exists(spark, path):
        return 0, 0
    it = _fs(spark, path).listFiles(_path(spark, path), True)
    files = size = 0
    while it.hasNext():
        status = it.next()
        if not status.getPath().getName().startswith((".", "_")):
            files += 1
            size += int(status.getLen())
    return files, size


def any_match(spark: SparkSession, pattern: str) -> bool:
    """True if some path matches the glob ``pattern``; only matches cross to Python."""
    found = _fs(spark, pattern).globStatus(_path(spark, pattern))
    return found is not None and len(found) > 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it does not exist."""
    if not exists(spark, path):
        return []
    return [s.getPath().getName() for s in _fs(spark, path).listStatus(_path(spark, path))]


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename, raising if the file system reports failure or ``dst`` exists.

    Hadoop would move ``src`` inside an existing folder and report success.
    """
    if exists(spark, dst):
        raise FileSystemError(f"rename of {src} to {dst} failed: the destination exists")
    ok = _fs(spark, src).rename(_path(spark, src), _path(spark, dst))
    if not ok:
        raise FileSystemError(f"rename of {src} to {dst} failed")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created; callers never pass user-supplied paths."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p) and not fs.delete(p, True):
        raise FileSystemError(f"delete of {path} failed")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (used for schema side files and markers)."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    jvm = _jvm(spark)
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
