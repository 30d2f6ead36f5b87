"""Token counts of the sections of a document.

A document is encoded once as a whole, as a model reads it, and the tokens
are then attributed to its sections (its lines, or the fields it was put
together from) by their position. Encoding sections one by one would give
other tokens at every seam. A token that reaches over a seam counts for one
section only, so the counts of a document's sections add up to its length:
``rule='first'`` gives it to the section of its first byte, ``'last'`` to
that of its last byte.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import map_batches, slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
COUNTS = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and the number of bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    widths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        widths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), widths


@lru_cache(maxsize=1)
def run_encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoding with the same tokens that takes white space as one piece, without looking ahead."""
    return tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=encoder(ranks)[0]._mergeable_ranks, special_tokens={})


def encode(text: str, ranks: bytes) -> np.ndarray:
    """The tokens of ``text``.

    The pattern that cuts texts into pieces cannot look behind a million
    spaces. Very long runs of white space are therefore encoded on their own,
    up to their last character, which belongs to the word that follows: the
    cuts fall where the pattern makes them, and the tokens are the same.
    """
    encoding, found, at = encoder(ranks)[0], [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        found += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  run_encoder(ranks).encode_to_numpy(text[run.start():end], disallowed_special=())]
        at = end
    found.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(found)


def section_counts(text: str, starts: np.ndarray, ranks: bytes, rule: str = "first") -> np.ndarray:
    """Tokens of ``text`` per section; ``starts`` are the sections' first characters, from 0 on."""
    widths = encoder(ranks)[1]
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    ends = np.cumsum(widths[encode(text, ranks)])
    if len(raw) != len(text):  # from characters to bytes
        starts = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[starts]
    at = ends - 1 if rule == "last" else np.concatenate(([0], ends[:-1])) if len(ends) else ends
    return np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(starts))


def line_starts(text: str) -> np.ndarray:
    """The first character of each line; a line ends after its line feed."""
    starts = [0]
    while (end := text.find("\n", starts[-1])) >= 0 and end + 1 < len(text):
        starts.append(end + 1)
    return np.array(starts)


def joined_fields(fields: Sequence[str], separator: str = "\n") -> tuple[Column, Column]:
    """Columns for a document made of ``fields``: its text, and the first character of each field."""
    parts = [F.concat(F.coalesce(F.col(f), F.lit("")), F.lit(separator)) for f in fields]
    starts, at = [], F.lit(0).cast("long")
    for part in parts:
        starts.append(at)
        at = at + F.length(part)
    return F.concat(*parts), F.array(*starts)


def count_tokens(docs: DataFrame, ranks_path: str | None = None, starts: Column | None = None,
                 rule: str = "first", key: str = "doc_id", text: Column | str = "text") -> DataFrame:
    """Token counts per section of every text of ``docs``.

    Returns ``doc_id``, ``section`` (from 0), its ``start`` and ``length`` in
    characters and ``n_tokens``. Sections are lines, or begin at the
    characters of the array column ``starts`` (ascending from 0; see
    ``joined_fields``). ``ranks_path`` is a byte-pair rank file, by default
    the English one in the folder that ``TOKENIZER_DIR`` names; it is read
    once, where the job is started, and shipped to the executors.

    An empty or NULL text is one section without tokens. Texts of any length
    are encoded whole. Repeated rows are counted each on its own.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, at, lengths, counts = [], [], [], []
                for doc_id, body, given in zip(*(c.to_pylist() for c in part.columns)):
                    body = body or ""
                    first = line_starts(body) if given is None else np.minimum(given, len(body))
                    at.append(first)
                    lengths.append(np.diff(first, append=len(body)))
                    counts.append(section_counts(body, first, ranks.value, rule))
                    ids += [doc_id] * len(first)
                sections = np.concatenate([np.arange(len(a)) for a in at])
                columns = [ids, sections, np.concatenate(at), np.concatenate(lengths), np.concatenate(counts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"),
                         (F.col(text) if isinstance(text, str) else text).alias("text"),
                         (F.lit(None) if starts is None else starts).cast("array<bigint>").alias("starts"))
    return map_batches(chosen, count, "doc_id long, section int, start long, length long, n_tokens long")
