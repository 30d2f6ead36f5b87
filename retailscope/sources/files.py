"""Folders of any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def is_folder(spark: SparkSession, path: str) -> bool:
    system, located = _located(spark, path)
    return system.exists(located) and system.getFileStatus(located).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in folder ``path``, sorted; none if it does not exist."""
    system, located = _located(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(located)) if system.exists(located) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    system, located = _located(spark, path)
    system.delete(located, True)
