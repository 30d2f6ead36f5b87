"""Mixing of sources towards target weights by Poisson replication.

Every source has a mean repetition rate: the share of characters it should
have in the mixture, divided by the share it has in the corpus. A document
is repeated a Poisson-distributed number of times with that mean. The
number comes from inverting the distribution at a uniform number hashed from
the document and the seed, so it needs no random state, is the same after a
lost task is run again, and no row has to know about any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import broadcast_if_small, checkpointed, unit_hash


def poisson_count(u: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds ``u``.

    Probabilities are carried as logarithms, so large means do not underflow.
    The terms end twelve standard deviations above the mean, where the rest
    of the distribution is below the resolution of ``u``.
    """
    terms = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("below"),
                     (u >= F.exp(-mean)).cast("int").alias("k"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean / k)
        below = acc["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"),
                        (acc["k"] + (u >= below).cast("int")).alias("k"))

    count = F.aggregate(F.sequence(F.lit(1), terms), start, step, lambda acc: acc["k"])
    return F.when(mean > 0, count).otherwise(0)


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.7,
                 volume: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: ``source``, its characters and its mean repetition ``rate``.

    ``weights`` gives each source's target share of the mixture (they are
    scaled to a sum of 1; a source that is not listed gets 0 and leaves the
    mixture). Without it the target shares are the natural ones raised to
    ``power``, which lifts small sources. ``volume`` is the size of the
    mixture relative to the corpus.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)).cast("double")).alias("chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("chars", F.lit(power)))
    else:
        listed = docs.sparkSession.createDataFrame(
            [(str(k), float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = (sizes.join(listed, "source", "left").fillna(0.0, ["weight"]))
    sizes = checkpointed(sizes)
    totals = sizes.filter("chars > 0").agg(F.sum("weight"), F.sum("chars")).first()
    scale = (totals[1] or 0.0) * volume / totals[0] if totals[0] else 0.0
    rate = F.coalesce(F.col("weight"), F.lit(0.0)) * scale / F.col("chars")
    return sizes.select("source", "chars", F.when(F.col("chars") > 0, rate).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.7,
                volume: float = 1.0, seed: int = 0, key: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Repeat each document by its source's rate and shuffle the copies globally.

    Returns the columns of ``docs``; a document drawn n times is n rows, in
    random order over random partitions. Sources are joined by broadcast
    after their number was checked, so a source that holds much of the
    corpus is not gathered anywhere; the shuffle deals copies by hash.

    NULL sources form a source of their own. Rows repeated in full are drawn
    alike. A source without any text has rate 0. An empty table stays empty.
    """
    rates = broadcast_if_small(source_rates(docs, weights, power, volume, source, text)
                               .select(F.col("source").alias("_of"), "rate"))
    identity = [F.col("row")[key], F.col("row")[text]]
    count = poisson_count(unit_hash(*identity, F.lit(seed)), F.col("rate"))
    drawn = (docs.select(F.struct("*").alias("row"))
             .join(rates, F.col("row")[source].eqNullSafe(F.col("_of")))
             .select("row", count.alias("n")).filter("n > 0")
             .select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
             .withColumn("place", F.xxhash64(*identity, "copy", F.lit(seed + 1))))
    return drawn.repartition(F.col("place")).sortWithinPartitions("place").select("row.*")
