"""Feature preparation and data splits.

Samples and splits are decided by a seeded hash of a row key rather than by
Spark's per-partition random generators, so the same seed and input give the
same rows however the data is partitioned or retried, and repeated rows of one
key never straddle two parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.stretches import running_sum


def hash_uniform(seed: int, *cols: str) -> Column:
    """A number in [0, 1) fixed by the seed and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement; by key hash when ``key`` is given, else Spark's sampler."""
    if key:
        return df.where(hash_uniform(seed, *key) < fraction)
    return df.sample(False, fraction, seed)


def rebalance(df: DataFrame, label: str, fractions: Mapping, seed: int, key: Sequence[str]) -> DataFrame:
    """Keeps each class at its own rate (a rate of 1 keeps the class whole)."""
    rate = None
    for value, fraction in fractions.items():
        cond = F.col(label) == value
        rate = F.when(cond, F.lit(float(fraction))) if rate is None else rate.when(cond, F.lit(float(fraction)))
    return df.where(hash_uniform(seed, *key) < rate)


def stratified_split(df: DataFrame, key: Sequence[str], fraction: float, seed: int,
                     part: str = "part", names: tuple[str, str] = ("validation", "train")) -> DataFrame:
    """Labels about ``fraction`` of rows (of every class alike) with ``names[0]``, the rest ``names[1]``."""
    return df.withColumn(part, F.when(hash_uniform(seed, *key) < fraction, names[0]).otherwise(names[1]))


def random_split(df: DataFrame, weights: Sequence[float], seed: int, key: Sequence[str]) -> list[DataFrame]:
    """Disjoint, complete split into parts of the given relative sizes."""
    total = float(sum(weights))
    u = hash_uniform(seed, *key)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = lo + w / total
        cond = (u >= lo) & (u < hi) if i < len(weights) - 1 else (u >= lo)
        parts.append(df.where(cond))
        lo = hi
    return parts


def bucketize(df: DataFrame, c: str, splits: Sequence[float], out: str, labels: Sequence[str] | None = None,
              skip_invalid: bool = False) -> DataFrame:
    """Left-closed bins of ``c``, the last closed on both sides, numbered from 0 or named by ``labels``.

    Values outside all bins, null and NaN give null, or lose their row with ``skip_invalid``.
    """
    x, last = F.col(c).cast("double"), len(splits) - 2
    names = labels or [float(i) for i in range(last + 1)]
    binned = df.withColumn(out, F.coalesce(*[
        F.when((x >= splits[i]) & ((x <= splits[i + 1]) if i == last else (x < splits[i + 1])) & ~F.isnan(x), F.lit(names[i]))
        for i in range(last + 1)]))
    return binned.where(F.col(out).isNotNull()) if skip_invalid else binned


def class_weights(df: DataFrame, label: str, weight: str = "weight", places: int = 2) -> DataFrame:
    """Positives get the negative share rounded half-up; negatives get one minus that."""
    share = df.select(F.round(F.avg(F.when(F.col(label) == 0, 1.0).otherwise(0.0)), places)).scalar()
    return df.withColumn(weight, F.when(F.col(label) == 1, share).otherwise(F.lit(1.0) - share))


def holdout_per_user(df: DataFrame, user: str, order: Sequence[str], start: int, stop: int,
                     position: str = "position", part: str = "part", stretch: int = 7 * 86_400) -> DataFrame:
    """Numbers each user's rows 1.. in ``order``; positions ``start..stop`` are ``test``, the rest ``train``.

    ``order`` should be a total order within a user and begin with a number, such as a time in seconds; ``stretch`` of
    these are handled together.
    """
    numbered = running_sum(df, [user], F.floor(F.col(order[0]) / stretch), order, F.lit(1), position).withColumn(position, F.col(position).cast("int"))
    return numbered.withColumn(part, F.when(F.col(position).between(start, stop), "test").otherwise("train"))
