"""Listing and removing files through the file system that a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern, in order."""
    path, system = _resolve(spark, pattern)
    return sorted(found.getPath().toString() for found in system.globStatus(path) or [])


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself."""
    path, system = _resolve(spark, folder)
    system.delete(path, True)
