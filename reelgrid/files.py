"""Helpers for small metadata files on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in ``directory`` (empty if it is missing), skipping those Spark treats as hidden."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target_path = get_filesystem_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        get_filesystem_and_path(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def publish_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Create a new text file atomically, so that readers never see a partial write."""
    staging_path = f"{directory}/.{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    publish(spark, staging_path, f"{directory}/{name}")
