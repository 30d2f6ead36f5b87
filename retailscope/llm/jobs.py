"""The operators applied to whole tables of a source folder.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import (language, lines, mixing, neardup, packing, quality, search, sharding, tokens, toxicity,
                             warc, whitening)
from retailscope.llm.common import SMALL_ROWS, fold, join_groups, read, stored
from retailscope.session import work_root


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 8,192 characters, near duplicates apart.

    Only texts that do not stand for their class need its number; any other
    text's own hash is that number.
    """
    docs = read(spark, source_dir, "documents").select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
    classes = stored(neardup.near_duplicates(docs).filter("class_hash != text_hash")
                     .groupBy("text_hash").agg(F.first("class_hash").alias("class_hash"), F.count("*").alias("rows")))
    placed = join_groups(docs, classes, ["text_hash"], "rows", F.xxhash64("doc_id"), few=SMALL_ROWS)
    return packing.pack(placed, cluster=F.coalesce("class_hash", "text_hash"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all web pages as WARC files in a new shared folder, and list the records read back.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``
    (SHA-256), ``record_type`` and, for revisits of an equal payload, the
    page it ``refers_to``.
    """
    pages = read(spark, source_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    folder = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    files = warc.write_archives(warc.mark_revisits(pages), folder)
    return warc.read_archives(spark, folder, files).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(read(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learnt from (``held_out``)."""
    docs = read(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents repeated towards their sources' target weights, in random order."""
    return mixing.mix_sources(read(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them is never learnt from (``held_out``)."""
    docs = read(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit(docs, read(spark, source_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return tokens.count_tokens(read(spark, source_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without later occurrences of repeated windows of three lines or sentences."""
    return lines.drop_repeated_windows(read(spark, source_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return neardup.near_duplicates(read(spark, source_dir, "documents")).select("doc_id", "class_id", "n_links")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth embedding."""
    vectors = search.quantised(read(spark, source_dir, "embeddings"))
    found = search.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt to 40 shards that each hold every source in proportion.

    One row per document with its ``size`` (bytes of the text and 16 for the
    rest), ``text_crc32``, ``shard`` and ``slot``. The ``law`` that holds is
    ``rows``: shards differ by one row at most. Shards are cut anew for
    another number of them, so there is no ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.interleave(read(spark, source_dir, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row for each.

    Embeddings are fitted in steps of 1/256, every distinct one once.
    """
    found = whitening.whiten(search.quantised(read(spark, source_dir, "embeddings"), 256))
    parts = F.arrays_zip("whitened", "explained")
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(parts).alias("place", "part")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n",
        F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), "part.whitened", "part.explained", "identity_error")
