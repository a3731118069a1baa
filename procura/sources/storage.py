"""Questions to the storage that Spark reads from, whatever its kind."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    system, location = _file_system(spark, path)
    return system.exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, location = _file_system(spark, path)
    return system.exists(location) and system.getFileStatus(location).isDirectory()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a pattern with ``*`` stands for."""
    system, location = _file_system(spark, pattern)
    return [found.getPath().toString() for found in system.globStatus(location) or []]
