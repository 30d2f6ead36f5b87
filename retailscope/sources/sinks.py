"""Writing results as catalog tables.

Every write goes to a folder of its own under the warehouse, and only a
complete one is given the table's name. So a failed run leaves the previous
table in place, runs at the same time do not disturb each other (the last to
finish gives the table its contents), and a frame that an earlier run
returned still reads its own rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.session import warehouse_dir


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def name_folder(spark: SparkSession, name: str, folder: str, tries: int = 20) -> None:
    """Make ``name`` the table over the Parquet files of ``folder``."""
    for left in reversed(range(tries)):
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        try:
            spark.catalog.createTable(name, path=folder, source="parquet")
            return
        except AnalysisException as error:  # another run has just named its own
            if not left or "ALREADY_EXISTS" not in str(error.getCondition()):
                raise


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, in place of any previous version, and read it back."""
    spark = df.sparkSession
    folder = f"{warehouse_dir(spark).rstrip('/')}/retailscope/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(folder)
    name_folder(spark, name, folder)
    return spark.read.parquet(folder)


def _by_position(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """The columns of ``df`` as those of ``schema``, in order, cast to its types."""
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(schema.fields)} columns, the rows have {len(df.columns)}")
    return df.toDF(*schema.names).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def recreate_table(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Create table ``name`` anew with ``schema`` and insert ``df`` by column position, cast to its types."""
    return replace_table(_by_position(df, name, schema), name)


def append_rows(df: DataFrame, name: str, once_per: str | None = None) -> DataFrame:
    """Append ``df`` to the existing table ``name`` by column position, cast to its types.

    The new files count when the write is complete; if it fails, a value that
    does not fit the target's type included, the table stays as it was. With
    ``once_per`` (a column such as a month), rows whose value the table
    already holds are left out, so an append that is run again adds nothing.
    Returns the table.
    """
    spark = df.sparkSession
    table = spark.table(name)
    rows = _by_position(df, name, table.schema)
    if once_per is not None:
        held = table.select(F.col(once_per).alias("_held")).distinct()
        rows = rows.join(held, F.col(once_per).eqNullSafe(F.col("_held")), "left_anti")
    rows.write.insertInto(name)
    return spark.table(name)
