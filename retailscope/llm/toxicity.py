"""Toxicity scores from subword embeddings.

A text is the bag of its character n-grams (3 to 5 characters within words,
word edges included). Every n-gram has an embedding, the embeddings of a
text are averaged, and a linear softmax over the average tells toxic from
clean texts. Embeddings and softmax are trained together. As n-grams are
shared between words, misspelt, inflected and compounded insults score
without having been seen.

The model is fitted where the job is started, on a sample of labelled rows
with a fixed bound; only n-gram numbers travel there. Scoring is a map over
all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import broadcast_if_small, map_batches, slices, unit_hash
from retailscope.llm.ngrams import character_ngrams, letters

BITS = 18
SIZES = range(3, 6)
NEUTRAL = 20  # n-grams without any meaning added to each bag: a few n-grams alone decide nothing
BIAS = -2.0   # log odds of a text that says nothing


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each n-gram's embedding seen through the softmax, as log odds of toxic to clean.

    The softmax is linear, so averaging these numbers gives the same odds as
    averaging the embeddings first.
    """

    weights: np.ndarray

    def score(self, text: str) -> float:
        held = np.zeros(1 << BITS, bool)
        held[character_ngrams(letters(text), SIZES, BITS)] = True
        found = self.weights[held]
        return float(1 / (1 + np.exp(-BIAS - found.sum(dtype=np.float64) / (len(found) + NEUTRAL))))


def train(bags: list[np.ndarray], labels: list[int], dimensions: int = 4, steps: int = 15_000,
          rate: float = 8.0, least_texts: int = 3, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax together to labelled bags, by stochastic gradient steps.

    About ``steps`` steps are made, so small samples are seen more often.
    N-grams of fewer than ``least_texts`` bags stay neutral: they could only
    be learnt by heart. Steps of more than twice this ``rate`` can run away
    and leave a model that knows nothing.
    """
    random = np.random.default_rng(seed)
    texts = np.bincount(np.concatenate([*bags, np.zeros(0, np.int64)]).astype(np.int64), minlength=1 << BITS)
    known = texts >= least_texts
    embeddings = random.normal(0, 0.1, (1 << BITS, dimensions)).astype(np.float32) * known[:, None]
    classes = random.normal(0, 0.5, (dimensions, 2)).astype(np.float32)
    bias = np.array([0, BIAS], np.float32)
    sizes, bags = [len(bag) + NEUTRAL for bag in bags], [bag[known[bag]] for bag in bags]
    for _ in range(-(-steps // max(len(bags), 1))):
        for k in random.permutation(len(bags)):
            rows = embeddings[bags[k]]
            mean = rows.sum(0) / sizes[k]
            odds = mean @ classes + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            if abs(error[0]) > 0.02:  # others are learnt
                embeddings[bags[k]] = rows - rate * (classes @ error)
                classes -= 0.05 * np.outer(mean, error)
    return ToxicityModel((embeddings @ (classes[:, 1] - classes[:, 0])).astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 4500, toxic_share: float = 0.35) -> ToxicityModel:
    """Fit a model on about ``sample_rows`` of the documents that have a label.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``toxic`` (0 or 1). The sample is drawn from the labels by a hash of the
    key, up to ``toxic_share`` of it toxic, and only then meets the texts,
    which count whole. A document with several labels is toxic if one says
    so; other labels than 0 and 1 and rows without a key are left out.
    Without any rows the model calls every text clean.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    wanted = {1: sample_rows * toxic_share, 0: sample_rows * (1 - toxic_share)}
    share = F.when(F.col("toxic") == 1, wanted[1] / counts.get(1, 1)).otherwise(wanted[0] / counts.get(0, 1))
    drawn = known.withColumn("place", unit_hash(F.col("doc_id"))).filter(F.col("place") < share)
    chosen = (docs.filter("text is not null").select("doc_id", "text").join(broadcast_if_small(drawn), "doc_id")
              .select("text", "toxic", "place"))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [np.unique(character_ngrams(letters(t), SIZES, BITS)).astype("<u4").tobytes()
                         for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1), part.column(2)],
                                                 names=["bag", "toxic", "place"])

    sample = map_batches(chosen, bags, "bag binary, toxic int, place double").collect()
    sample.sort(key=lambda r: (r.place, r.toxic))
    return train([np.frombuffer(r.bag, "<u4") for r in sample], [r.toxic for r in sample])


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row of ``docs``.

    Only the text decides, so repeated rows get the same. NULL and empty texts get the score of a text that
    says nothing, which is low.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, whatever was learnt

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = np.array([shared.value.score(t or "") for t in part.column(1).to_pylist()], float)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return map_batches(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")),
                       scored, "doc_id long, score double, predicted int")
