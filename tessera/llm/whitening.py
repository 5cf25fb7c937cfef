"""Whitening embeddings: components without correlation and with equal variance.

Entries are rounded down to steps of 1/64, so near copies become equal vectors. Equal vectors are grouped, and
all the work is done once for each distinct one: it enters the covariance with a weight, is whitened, and
the result is joined back to its rows. Tasks multiply centred blocks of vectors and add up the products; only the
sums, whose size depends on the number of dimensions alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import join_spread
from tessera.session import shared_dir

STEPS, OFFSET = 64, 1_000_000
LARGEST = float(1 << 30)
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _stepped(entry: Column) -> Column:
    steps = F.least(F.greatest(entry.cast("double") * STEPS, F.lit(-LARGEST)), F.lit(LARGEST))
    return F.floor(steps).cast("int") + OFFSET


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], column: str, kind: str) -> np.ndarray:
    """The sum over all rows of the numbers that ``part`` makes of a block's vectors and weights."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0), batch.num_rows), batch.column(1).to_numpy()).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select(column, "weight").mapInArrow(work, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.orderBy("place").toArrow()
    return found["value"].to_numpy()


def _covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    def products(block: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred * weight[:, None]).T @ centred

    return _summed(vectors, products, column, "double").reshape(len(mean), -1) / n


def _deviation(apart: np.ndarray) -> pa.Array:
    """Sums of squares per row; null where one exceeds 64 bits."""
    if (apart.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
        return pa.array((apart * apart).sum(axis=1))
    sums = [sum(v * v for v in row) for row in apart.tolist()]
    return pa.array([s if s < 2**63 else None for s in sums], pa.int64())


def whiten_embeddings(rows: DataFrame, components: int = 16, by_count: bool = False) -> DataFrame:
    """Projects every vector on the strongest components and scales these to a variance of 1.

    Takes vec_id and embedding; other columns are ignored. Each distinct vector has the weight 1 in the fit, or with
    ``by_count`` the number of its rows. Returns for each row and component, numbered from 1: n (sum of weights),
    deviation (squared distance from the mean, times n squared), whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of the result is from the identity, at most).

    Rows whose vector is null or holds null, infinite or undefined entries are left out. Shorter vectors count as ending in
    zeros, and entries beyond 2^24 as 2^24. Repeated rows are all returned. Components without variance can't be scaled and are left
    out, so a table with fewer than two distinct vectors gives an empty result.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    sound = rows.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    known = sound.select(F.col("vec_id").cast("long"), F.transform("embedding", _stepped).alias("x"))
    size = known.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return spark.createDataFrame([], RESULT)
    known = known.withColumn("x", F.concat("x", F.array_repeat(F.lit(OFFSET), F.lit(size) - F.size("x"))))
    distinct = known.groupBy("x").agg(F.count("*").alias("copies")).withColumn(
        "weight", F.col("copies") if by_count else F.lit(1).cast("long")).checkpoint()

    n = distinct.agg(F.sum("weight")).first()[0]
    sums = _summed(distinct, lambda block, weight: (block.astype(np.int64) * weight[:, None]).sum(axis=0), "x", "long")
    values, vectors = np.linalg.eigh(_covariance(distinct, "x", sums / n, n))
    strongest = np.argsort(-values)[:components]
    strongest = strongest[values[strongest] > values.max() * 1e-12]
    if not len(strongest):
        return spark.createDataFrame([], RESULT)
    axes, explained = vectors[:, strongest] / np.sqrt(values[strongest]), values[strongest] / values.sum()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column("x"), batch.num_rows).astype(np.int64) * n - sums
            white = (apart / n) @ axes
            ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, _deviation(apart), pa.ListArray.from_arrays(ends, white.ravel())],
                                             [*batch.schema.names, "deviation", "white"])

    white = distinct.mapInArrow(project, "x array<int>, copies long, weight long, deviation long, white array<double>").checkpoint()
    mean = _summed(white, lambda block, weight: (block * weight[:, None]).sum(axis=0), "white", "double") / n
    error = float(np.abs(_covariance(white, "white", mean, n) - np.eye(len(strongest))).max())
    shares = F.array(*[F.lit(float(e)) for e in explained])
    return join_spread(known, white, "x", "copies").select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
