"""Near-duplicate join on word n-grams: MinHash bands, then exact verification.

1. Every text becomes its set of hashed five-word n-grams and a MinHash
   signature, cut into bands. The number of bands and of rows per band
   follows from the similarity and recall asked for.
2. Texts with equal sets are one *version*; copies are never paired with
   each other, they only count.
3. A shuffle on the band hashes finds the versions that share a band. Each
   is tied to the smallest one of its band, not to every other, so a band
   with k versions gives k rows. What hangs together is a candidate group.
4. The n-gram sets of candidates (and only theirs) are dealt to their group
   and every pair in it is verified on the full sets. A large group is cut
   into blocks that meet two by two in separate tasks, so no task holds more
   than two blocks, and pairs are counted where they are found instead of
   being written out.
5. Verified links make the final classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import broadcast_if_small, checkpointed, map_batches, slices
from retailscope.llm.components import components
from retailscope.llm.ngrams import mix, word_ngrams

BLOCK_TEXTS = 1_000
BLOCK_NGRAMS = 2_000_000


def choose_bands(similarity: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band that find a pair of ``similarity`` with probability ``recall``.

    More rows per band mean fewer false candidates; the most rows whose
    bands still fit into ``hashes`` MinHashes are taken.
    """
    best = None
    for rows in range(1, hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-min(similarity ** rows, 1 - 1e-12))))
        if bands * rows <= hashes:
            best = max(bands, 1), rows
    if best is None:
        raise ValueError("the recall needs more hashes")
    return best


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of the MinHash signature of a non-empty set."""
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(ngrams), 4096):
        lowest = np.minimum(lowest, (ngrams[None, start:start + 4096] * factors).min(1))
    total = np.zeros(bands, np.uint64)
    for row in lowest.reshape(bands, rows).T:
        total = mix(total * np.uint64(31) + row)
    return total


def version_of(ngrams: np.ndarray) -> int:
    """A 64-bit number that texts with the same n-gram set share."""
    with np.errstate(over="ignore"):
        both = np.array([ngrams.sum(), np.bitwise_xor.reduce(ngrams)], np.uint64)
        return int(mix(mix(both[:1]) + both[1:] + np.uint64(len(ngrams))).view(np.int64)[0])


def shared_ngrams(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many n-grams each set of ``left`` shares with each of ``right``, as a matrix."""
    sets = left + right
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(values)) > 1  # others are in one set only
    keep = common[column]
    column, row = (np.cumsum(common) - 1)[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[part], column[part] - start] = 1
        total += holds[:len(left)] @ holds[len(left):].T
    return total


def linked(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs have a Jaccard similarity of at least ``similarity``, as a Boolean matrix."""
    shared = shared_ngrams(left, right).astype(np.float64)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return shared >= similarity * (sizes - shared) - 1e-9


def local_roots(links: np.ndarray) -> np.ndarray:
    """The smallest index each index of a symmetric Boolean matrix is connected to."""
    roots = np.arange(len(links))
    while True:
        lowest = np.minimum(np.where(links, roots[None, :], len(links)).min(1), roots)
        lowest = lowest[lowest]
        if (lowest == roots).all():
            return roots
        roots = lowest


def _signatures(size: int, bands: int, rows: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = []
                for text in part.column(2).to_pylist():
                    ngrams = word_ngrams(text or "", size)
                    found.append((version_of(ngrams), len(ngrams), band_hashes(ngrams, bands, rows).view(np.int64))
                                 if len(ngrams) else (None, 0, None))
                version, n, hashes = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(version, pa.int64()), pa.array(n, pa.int64()),
                     pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "version", "n", "bands"])
    return signatures


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ngrams = [word_ngrams(t, size).tobytes() for t in part.column("text").to_pylist()]
                kept = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(ngrams, pa.binary())],
                                                 names=[*kept.schema.names, "ngrams"])
    return sets


def _verify(similarity: float):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list]]:
        """The rows of one group and pair of blocks at a time; the input is sorted by them."""
        now, rows = None, []
        for batch in batches:
            for part in slices(batch):
                for group, low, high, block, version, copies, ngrams in zip(*(c.to_pylist() for c in part.columns)):
                    if (group, low, high) != now:
                        if rows:
                            yield now[1], now[2], rows
                        now, rows = (group, low, high), []
                    if not rows or rows[-1][:2] != (block, version):  # a repeated row brings its text again
                        rows.append((block, version, copies, np.frombuffer(ngrams, np.uint64)))
        if rows:
            yield now[1], now[2], rows

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for low, high, rows in groups(batches):
            left, right = [r for r in rows if r[0] == low], [r for r in rows if r[0] == high]
            if not left or not right:
                continue
            links = linked([r[3] for r in left], [r[3] for r in right], similarity)
            versions = np.array([r[1] for r in left] + [r[1] for r in right if high != low], np.int64)
            if high == low:
                np.fill_diagonal(links, False)
                partners, whole = links @ np.array([r[2] for r in right]), links
            else:
                partners = np.concatenate([links @ np.array([r[2] for r in right]),
                                           links.T @ np.array([r[2] for r in left])])
                whole = np.block([[np.zeros((len(left),) * 2, bool), links],
                                  [links.T, np.zeros((len(right),) * 2, bool)]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(versions), pa.array(versions[local_roots(whole)]), pa.array(partners, pa.int64())],
                names=["version", "root", "partners"])
    return verify


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, size: int = 5,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate class of every row of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (Spark's
    ``xxhash64`` of the text), ``class_id`` (the smallest ``doc_id`` that the
    document is linked to, directly or over others), ``class_hash`` (the text
    hash of the document that stands for the class), ``n_links`` (how many
    other rows have at least this Jaccard ``similarity``, copies included)
    and ``first`` (true for the rows that stand for their class: those with
    its smallest key and, under it, smallest text hash).

    Words are runs of letters and digits in lower case; a text with fewer
    than ``size`` words is one n-gram. Texts without a word link to nothing
    and stand for themselves. A row without a key takes part; a class of
    such rows only has a NULL id. A repeated row is a copy like any other.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.col(text).alias("text"))
    signed = checkpointed(map_batches(texts, _signatures(size, bands, rows),
                                      "doc_id long, text_hash long, version long, n long, bands array<long>"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    versions = checkpointed(signed.filter("version is not null").groupBy("version").agg(
        F.count("*").alias("copies"), F.max("n").alias("n"), F.min(place).alias("head"), F.first("bands").alias("bands")))

    in_band = versions.select("version", F.posexplode("bands").alias("band", "hash"))
    hubs = (in_band.groupBy("band", "hash").agg(F.min("version").alias("hub"), F.max("version").alias("other"))
            .filter("hub != other").drop("other"))
    candidates = in_band.join(hubs, ["band", "hash"]).select(F.col("version").alias("a"), F.col("hub").alias("b"))
    members = components(candidates).join(versions, F.col("node") == F.col("version")).select(
        F.col("root").alias("group"), "version", "copies", "n", "head")
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / F.lit(BLOCK_TEXTS), F.sum("n") / F.lit(BLOCK_NGRAMS))).cast("int").alias("blocks"))
    members = checkpointed(members.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64("version"), F.col("blocks")).cast("int")).drop("n"))

    standing = texts.join(broadcast_if_small(members), (F.col("text_hash") == F.col("head.text_hash"))
                          & F.col("doc_id").eqNullSafe(F.col("head.doc_id")))
    with_sets = map_batches(standing.select("group", "block", "blocks", "version", "copies", "text"), _sets(size),
                            "group long, block int, blocks int, version long, copies long, ngrams binary")
    dealt = (with_sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                     "block", "version", "copies", "ngrams")
             .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "block", "version"))
    verified = checkpointed(map_batches(dealt, _verify(similarity), "version long, root long, partners long"))

    classes = components(verified.select("version", "root"), "version", "root")
    partners = verified.groupBy("version").agg(F.sum("partners").alias("partners"))
    linked_versions = (versions.select("version", "copies", "head").join(partners, "version", "left")
                       .join(classes, F.col("version") == F.col("node"), "left")
                       .select("version", "head", F.coalesce("root", "version").alias("root"),
                               (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
                       .filter("n_links > 0"))
    heads = linked_versions.groupBy("root").agg(F.min("head").alias("class_head"))
    found = checkpointed(linked_versions.join(heads, "root").select("version", "n_links", "class_head"))
    alone = F.col("n_links").isNull()
    return signed.join(broadcast_if_small(found), "version", "left").select(
        "doc_id", "text_hash", F.when(alone, F.col("doc_id")).otherwise(F.col("class_head.doc_id")).alias("class_id"),
        F.when(alone, F.col("text_hash")).otherwise(F.col("class_head.text_hash")).alias("class_hash"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (alone | place.eqNullSafe(F.col("class_head"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate class.

    See ``near_duplicates`` for the classes and for the document that stays.
    Of a row that is repeated with key and text, one stays.
    """
    placed = near_duplicates(docs, similarity, recall, key=key, text=text).filter("n_links > 0")
    linked_rows = checkpointed(placed.groupBy("doc_id", "text_hash").agg(
        F.first("first").alias("first"), F.count("*").alias("rows")))
    rows = docs.select(F.struct("*").alias("row")).withColumn("hash", F.xxhash64(F.col("row")[text]))

    def join(which: str, how: str, frame: DataFrame) -> DataFrame:
        some = broadcast_if_small(linked_rows.filter(which).select("doc_id", "text_hash"))
        return frame.join(some, frame["row"][key].cast("long").eqNullSafe(some["doc_id"])
                          & (frame["hash"] == some["text_hash"]), how)

    kept = join("not first or rows > 1", "left_anti", rows)
    repeated = "first and rows > 1"
    if not linked_rows.filter(repeated).isEmpty():
        again = join(repeated, "left_semi", rows)
        kept = kept.union(again.groupBy(again["row"][key], "hash").agg(F.first("row").alias("row")).select("row", "hash"))
    return kept.select("row.*")
