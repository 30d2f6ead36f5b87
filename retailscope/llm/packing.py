"""Best-fit packing of texts into training sequences under conflicts.

Texts are cut into pieces of at most ``capacity`` characters and the pieces
are packed into sequences of that capacity. Two pieces conflict, and never
share a sequence, when they come from the same source or from the same
cluster of duplicates, so that no sequence repeats a text or shows only one
source.

Pieces are dealt to partitions by hash and packed in runs of ``run_rows``
rows, longest first. A run holds its open sequences ordered by the room they
have left, and each carries a bitmap of its sources and one of its clusters.
The search starts at the smallest room that fits and goes on to the next
larger one until it meets a compatible sequence, which therefore is the
tightest one. Memory is bounded by a run, and no partition needs the rows of
another, so a source or cluster with much of the corpus is spread evenly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import map_batches, slices

PIECES = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("cluster", pa.int64()),
                    ("start", pa.int64()), ("length", pa.int64()), ("text", pa.string())])
PIECES_DDL = "doc_id long, source string, cluster long, start long, length long, text string"


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The sequence number of each piece, packed in the given order.

    ``None`` as a source or cluster conflicts with nothing.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bit = {c: 1 << i for i, c in enumerate(dict.fromkeys(c for c in clusters if c is not None))}
    rooms = 0  # bit r is set when some sequence has exactly r characters left
    at_room: dict[int, list[int]] = defaultdict(list)
    seen_sources: list[int] = []
    seen_clusters: list[int] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = source_bit.get(source, 0), cluster_bit.get(cluster, 0)
        found, room = None, length
        rest = rooms >> length
        while rest and found is None:
            step = (rest & -rest).bit_length() - 1
            room += step
            found = next((b for b in at_room[room] if not (seen_sources[b] & s or seen_clusters[b] & c)), None)
            rest >>= step + 1
            room += found is None
        if found is None:
            found, room = len(seen_sources), capacity
            seen_sources.append(0)
            seen_clusters.append(0)
        else:
            at_room[room].remove(found)
            if not at_room[room]:
                rooms ^= 1 << room
        seen_sources[found] |= s
        seen_clusters[found] |= c
        at_room[room - length].append(found)
        rooms |= 1 << (room - length)
        placed.append(found)
    return placed


def _cut(capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, source, cluster, text in zip(*(c.to_pylist() for c in part.columns)):
                    text = text or ""
                    for start in range(0, max(len(text), 1), capacity):
                        piece = text[start:start + capacity]
                        rows.append((doc_id, source, cluster, start, len(piece), piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
    return cut


def _pack(capacity: int, run_rows: int):
    def packed(run: pa.Table, first: int) -> tuple[pa.Table, int]:
        lengths = run["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        run = run.take(pa.array(order))
        clusters = pc.if_else(pa.array(lengths[order] > 0), run["cluster"].combine_chunks(), None)  # nothing is no copy
        bins = np.array(best_fit(lengths[order].tolist(), run["source"].to_pylist(), clusters.to_pylist(), capacity))
        by_bin = np.argsort(bins, kind="stable")
        bins = bins[by_bin]
        slot = np.arange(len(bins)) - np.searchsorted(bins, bins)
        run = run.take(pa.array(by_bin)).select(["doc_id", "source", "start", "length", "text"])
        return (run.add_column(0, "sequence_id", pa.array(bins + first, pa.int64()))
                .add_column(1, "slot", pa.array(slot, pa.int32()))), first + int(bins[-1]) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, rows = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, run_rows - rows)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                rows += part.num_rows
                if rows == run_rows:
                    run, number = packed(pa.Table.from_batches(waiting), number)
                    yield from run.to_batches()
                    waiting, rows = [], 0
        if rows:
            yield from packed(pa.Table.from_batches(waiting), number)[0].to_batches()
    return pack


def pack(docs: DataFrame, capacity: int = 8192, cluster: Column | None = None, run_rows: int = 4096,
         key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Pack the texts of ``docs`` into sequences of ``capacity`` characters.

    Returns one row per piece: ``sequence_id``, ``slot`` (its place in the
    sequence, from 0), ``doc_id``, ``source``, ``start`` and ``length`` (the
    piece's characters within the document) and ``text``. ``cluster`` is an
    integer that duplicates share; by default a hash of the text, which
    keeps repeated documents apart.

    Nothing is dropped: a long text becomes several pieces, an empty or NULL
    text one piece without characters, which is in no cluster. Rows without a source conflict
    through their cluster only. Repeated rows are packed each on its own.
    An empty table gives an empty result.
    """
    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
                         (F.xxhash64(text) if cluster is None else cluster).cast("long").alias("cluster"),
                         F.col(text).alias("text"))
    place = F.xxhash64("doc_id", "cluster", "start")
    dealt = (map_batches(chosen, _cut(capacity), PIECES_DDL)
             .repartition(place).sortWithinPartitions(place, "doc_id", "source"))
    return map_batches(dealt, _pack(capacity, run_rows), "sequence_id long, slot int, doc_id long, source string, "
                                                         "start long, length long, text string")
