"""Streaming sources over feed folders.

A feed is a folder of Parquet files that are delivered one after the other,
or a single table file among others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.sources.files import is_folder

BATCH_BYTES = 4 << 30


def read_feed(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
              max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet folder or file at ``path``.

    A micro-batch takes files up to ``max_bytes``, or at most ``max_files``.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", max_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")  # a stream reads folders only
    return reader.option("pathGlobFilter", name).parquet(folder)
