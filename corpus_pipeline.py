"""A training corpus from raw documents, in five stages.

``run(spark, source_dir)`` takes ``documents.parquet`` of a folder through
``STAGES``. Every stage is a function of the session, the documents its
predecessor kept and the source folder; its result is written as Parquet to
the cluster's shared folder and read again, so a lost executor never sends
the work back beyond the stage it was in. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import language, lines, mixing, neardup, packing
from retailscope.llm.common import read, unused
from retailscope.session import work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents unlike every language of the corpus, and those without a letter."""
    names = tuple(unused(docs, "lang_pred", "score", "rejected"))
    found = language.identify(docs, language.fit(docs), names=names)
    return found.filter(~F.col(names[2])).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut repeated passages from the texts, and drop documents that had nothing else."""
    lost, = unused(docs, "removed_lines")
    shorter = lines.drop_repeated_windows(docs, removed=lost)
    left = shorter.filter((F.col(lost) == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return neardup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents towards the sources' target weights, and shuffle them."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the packed sequences."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
