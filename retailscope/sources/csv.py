"""CSV import and export under a declared schema.

Spark's CSV reader leaves a numeric column as text when it meets a token
such as ``NA`` or ``nan``, and schema inference costs a full pass. The
reader here reads every column as text, turns the missing-value tokens of
numeric columns into NULL and casts to the declared types, so the result is
typed the same whatever the file holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_TOKENS = ("", "nan", "NaN", "NA", "NAN", "null", "NULL", "None")
# Stands for a quoted empty field while a file is read, to tell it from a missing one.
QUOTED_EMPTY = "\u0001empty"


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType,
                      missing_tokens: Sequence[str] = MISSING_TOKENS, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header row under ``schema``.

    Columns are matched by header name. Text columns keep their value, white
    space at the ends included; an empty field is NULL and a quoted empty
    one is empty text. Numeric columns read the missing-value tokens as
    NULL. Quoted fields may hold commas and quotes, and line breaks too with
    ``multi_line``, which keeps Spark from splitting large files.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
           .option("emptyValue", QUOTED_EMPTY)
           .option("mode", "FAILFAST").option("enforceSchema", False)
           .schema(as_text).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(c == QUOTED_EMPTY, "").otherwise(c).alias(f.name))
        else:
            token = F.trim(F.when(c != QUOTED_EMPTY, c))
            cols.append(F.when(token.isin(list(missing_tokens)) | token.isNull(), F.lit(None))
                        .otherwise(token).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header; NULL as an empty field, NaN as ``nan``.

    Text is quoted where it has to be: empty text stays distinct from NULL,
    and separators and white space at the ends survive. By default an existing
    ``path`` is an error rather than replaced; pass ``mode="overwrite"`` to
    replace it.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit("nan")).otherwise(c.cast("string"))
        cols.append(c.alias(f.name))
    (df.select(*cols).write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("emptyValue", '""').option("nullValue", None).csv(path))
