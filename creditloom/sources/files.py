"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v\d{6}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_versions(spark: SparkSession, directory: str) -> list[str]:
    """List the version names in a directory, newest first, including incomplete versions."""
    return [
        name
        for name in reversed(list_dir(spark, directory))
        if _VERSION_PATTERN.fullmatch(name)
    ]


def iter_complete_versions(spark: SparkSession, directory: str) -> Iterator[str]:
    """Iterate over the versions from ``list_versions`` that have a ``_SUCCESS`` marker."""
    return (
        name
        for name in list_versions(spark, directory)
        if is_complete(spark, f"{directory}/{name}")
    )


def count_parquet_rows(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer, without running a Spark job."""
    apache = spark._jvm.org.apache
    hadoop_path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    parquet_hadoop = apache.parquet.hadoop
    input_file = parquet_hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet_hadoop.ParquetFileReader.open(input_file)
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write a Spark-style ``_SUCCESS`` marker to a multi-part output directory."""
    write_text(spark, f"{directory}/_SUCCESS", "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory that is deleted on success and kept for recovery on failure."""
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    yield staging_dir
    fs.delete(hadoop_path, True)
