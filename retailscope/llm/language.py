"""Language identification by the nearest of several centroids per language.

A text is a vector of the TF-IDF weights of its hashed character n-grams (2
and 3 characters within words), scaled to length 1. Every language is
described by a few centroids, found by clustering sampled texts of it, since
its genres differ. A text gets the language of the centroid with the highest
cosine, and is rejected when even that one is much farther away than the
language's own texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import map_batches, slices, unit_hash
from retailscope.llm.ngrams import character_ngrams, letters

BITS = 12
SIZES = range(2, 4)
UNKNOWN = "und"


def frequencies(texts: list[str]) -> np.ndarray:
    """The share of each n-gram number in each text; zeros for a text without letters."""
    rows = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(rows, texts):
        found = character_ngrams(letters(text), SIZES, BITS)
        if len(found):
            row += np.bincount(found, minlength=1 << BITS) / len(found)
    return rows


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def clustered(rows: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """At most ``k`` unit centroids of unit ``rows``, by k-means with cosine similarity."""
    random = np.random.default_rng(seed)
    centres = rows[random.permutation(len(rows))[:k]]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = unit(np.stack([rows[nearest == c].sum(0) for c in np.unique(nearest)]))
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """``centroids[i]`` belongs to ``languages[i]`` and rejects texts of a cosine below ``lowest[i]``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    lowest: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and rejection of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = unit(frequencies(texts) * self.idf) @ self.centroids.T
        best = cosines.argmax(1)
        score = np.clip(cosines.max(1).astype(float), 0, 1)
        blank = [not any(map(str.isalpha, t)) for t in texts]
        return ([UNKNOWN if b else self.languages[i] for b, i in zip(blank, best)],
                np.where(blank, 0.0, score), blank | (score < self.lowest[best]))


def fit(labelled: DataFrame, sample_rows: int = 2000, centroids: int = 4, slack: float = 0.8,
        languages: int = 100) -> LanguageModel:
    """Fit centroids on about ``sample_rows`` rows of ``labelled`` (``text``, ``lang``).

    The ``languages`` with the most different texts are learnt. Each gets an
    equal part of the sample, which is drawn by a hash of the text; texts
    count whole, and those that occur again and again count once. A text is rejected below ``slack`` times
    the cosines of a language's own texts (their lowest hundredth). The
    default keeps nearly all unseen texts of the languages learnt and hardly
    any of another language; at 0.5 most texts of a language close to a
    learnt one pass. Rows without text or language are left out.
    """
    place = unit_hash(F.col("text"))
    rows = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang", place.alias("place"))
    counts = rows.select("lang", "place").distinct().groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    each = sample_rows / max(len(counts), 1)
    share = labelled.sparkSession.createDataFrame([(r["lang"], each / r["count"]) for r in counts], "lang string, share double")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [r.tobytes() for r in frequencies(part.column(0).to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1), part.column(2)],
                                                 names=["vector", "lang", "place"])

    chosen = (rows.join(F.broadcast(share), "lang").filter("place < share")  # at most one row per language
              .groupBy("lang", "place").agg(F.first("text").alias("text")).select("text", "lang", "place"))
    sample = map_batches(chosen, vectors, "vector binary, lang string, place double").collect()
    if not sample:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.ones(1 << BITS), np.zeros(0))
    sample.sort(key=lambda r: (r.place, r.lang))
    tf = np.stack([np.frombuffer(r.vector, np.float32) for r in sample])
    idf = np.log((1 + len(tf)) / (1 + (tf > 0).sum(0))) + 1
    weighted, of = unit(tf * idf), np.array([r.lang for r in sample])
    names, centres, lowest = [], [], []
    for language in sorted(set(of)):
        own = weighted[(of == language) & (tf.sum(1) > 0)]
        if len(own):
            found = clustered(own, centroids)
            centres.append(found)
            names += [str(language)] * len(found)
            lowest += [slack * float(np.quantile((own @ found.T).max(1), 0.01))] * len(found)
    return LanguageModel(names, np.concatenate(centres).astype(np.float32) if centres else np.zeros((0, 1 << BITS)),
                         idf.astype(np.float32), np.array(lowest))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to ``docs``, or the same under other ``names``.

    Columns of these names are replaced. Only the text decides, so repeated
    rows get the same. NULL texts
    and texts without a letter are ``und`` with score 0 and rejected. A
    rejected text with letters still names its nearest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in names]
    fields = docs.select(*kept).schema
    for name, kind in zip(names, ("string", "double", "boolean")):
        fields = fields.add(name, kind)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column(kept.index(text)).to_pylist()]
                languages, scores, rejected = shared.value.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages), pa.array(scores), pa.array(rejected)],
                    names=[*kept, *names])

    return map_batches(docs.select(*kept), predicted, fields)
