"""Whitening of vectors by their principal components, with repeated vectors counted apart.

Equal vectors are reduced to one row with their number. The covariance is a
weighted matrix product over these rows, each weighing one (so that copies do
not bend the result) or as much as its copies. Every distinct vector is whitened
once, and the result is joined back to the rows that hold it.

Means and products are summed per task, and what is added up and brought to the
driver is one number per pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import join_groups, map_batches, slices, stored


def as_rows(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), kind)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _summed(table: DataFrame, part, width: int, kind: str) -> np.ndarray:
    """The sum over all rows of the matrices that ``part`` makes of vectors and weights."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for piece in slices(batch, 4096):
                found = part(piece.column(0), piece.column(1).to_numpy(zero_copy_only=False))
                total = found if total is None else total + found
        if total is not None:
            i, j = (a.ravel() for a in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "x"])

    rows = map_batches(table, summed, f"i long, j long, x {kind}").groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    matrix = np.zeros((max((r.i for r in rows), default=0) + 1, width), np.int64 if kind == "long" else float)
    for i, j, x in rows:
        matrix[i, j] = x
    return matrix


def covariance(table: DataFrame, vector: str, weight: Column, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and weighted covariance of a column of vectors, centred before they are multiplied."""
    table = table.select(vector, weight.cast("long").alias("weight"))
    whole = dict(table.dtypes)[vector] == "array<bigint>"
    kind, number = ("long", np.int64) if whole else ("double", float)
    n = table.agg(F.sum("weight")).first()[0] or 0
    sums = _summed(table, lambda x, w: w[None, :] @ as_rows(x, width, number), width, kind)[0]
    middle = sums / max(n, 1)

    def product(x: pa.Array, w: np.ndarray) -> np.ndarray:
        centred = as_rows(x, width, float) - middle
        return (centred * w[:, None]).T @ centred

    return n, sums, _summed(table, product, width, "double") / max(n, 1)


def axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest eigenvalues of a covariance, at most ``most``, and their unit eigenvectors as columns.

    Directions without variance beyond rounding are left out.
    """
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > max(values.max(initial=0), 0) * len(values) * np.finfo(float).eps]
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, components: int = 4, by_copies: bool = False) -> DataFrame:
    """Whitened principal components of integer ``vectors`` (``vec_id``, ``weights``: array of long).

    Returns for every row ``vec_id``, ``whitened`` (the projections on the
    first ``components`` principal axes, each of variance 1 over the fit),
    ``explained`` (each axis's share of the variance), ``n`` (the weight of
    the fit: its distinct vectors, or all rows with ``by_copies``),
    ``deviation`` (exact squared distance from the mean, times n squared) and
    ``identity_error`` (largest entry of the measured covariance of
    ``whitened`` minus the identity).

    Shorter vectors count as ending in zeros. Directions without variance
    give no component, so equal vectors only have empty lists. Rows with a
    NULL vector or entry are not allowed (see ``search.quantised``); a
    repeated row comes back as often as it is there. No rows give none.
    """
    identity = [F.xxhash64(F.lit(salt), "weights").alias(name) for salt, name in ((1, "a"), (2, "b"))]
    distinct = stored(vectors.groupBy("weights").agg(F.count("*").alias("copies")))
    weight = F.col("copies") if by_copies else F.lit(1)
    width = distinct.agg(F.max(F.size("weights"))).first()[0] or 1
    n, sums, matrix = covariance(distinct, "weights", weight, width)
    values, directions = axes(matrix, components)
    projection = directions / np.sqrt(values)
    of_sums = sum(int(s) ** 2 for s in sums)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 4096):
                x = as_rows(part.column(0), width, np.int64)
                wide = float(np.abs(x).max(initial=0)) * width * max(float(np.abs(sums).max(initial=0)), float(np.abs(x).max(initial=0)))
                exact = x if wide < 2 ** 62 else x.astype(object)
                squares, products = (exact * exact).sum(1), (exact * sums).sum(1)
                far = [Decimal(n * n * int(s) - 2 * n * int(p) + of_sums) for s, p in zip(squares, products)]
                found = (x - sums / n) @ projection
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(far, pa.decimal128(38, 0)), pa.array(list(found), pa.list_(pa.float64()))],
                    names=["copies", "a", "b", "deviation", "whitened"])

    once = stored(map_batches(distinct.select("weights", "copies", *identity), whitened,
                              "copies long, a long, b long, deviation decimal(38,0), whitened array<double>"))
    spread = covariance(once, "whitened", weight, len(values))[2] if len(values) else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))
    rows = vectors.select("vec_id", *identity)
    return join_groups(rows, once, ["a", "b"], "copies", F.xxhash64("vec_id")).select(
        "vec_id", "whitened", F.lit([float(v) for v in values / max(np.trace(matrix), 1e-300)]).cast("array<double>")
        .alias("explained"), F.lit(n).cast("long").alias("n"), "deviation", F.lit(error).alias("identity_error"))
