"""Whitened embeddings against NumPy on the distinct vectors."""

import math

import numpy as np

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def steps(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def test_equals_numpy_on_distinct_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=5) * [3, 2, 1, 1, 0.5]], "x") for i in range(200)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(300)]  # one vector on more than half of all rows
    rows += [(7, rows[7][1], "x"), (None, rows[8][1], "x")]
    odd = [(2000, None, "x"), (2001, [1.0, None, 0.0, 0.0, 0.0], "x"), (2002, [float("nan")] * 5, "x"), (2003, [float("inf")] * 5, "x")]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=3).toPandas()
    x = np.array([steps(r[1]) for r in rows])
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(found) == 3 * len(rows) and set(found["n"]) == {len(fit)}
    assert found["identity_error"].max() < 1e-9
    apart = {r[0]: len(fit) * v - fit.sum(axis=0) for r, v in zip(rows, x)}
    for number in (1, 2, 3):
        one = found[(found["component"] == number) & found["vec_id"].notna()].drop_duplicates("vec_id").set_index("vec_id")
        axis = vectors[:, -number] / math.sqrt(values[-number])
        want = np.array([apart[i] / len(fit) @ axis for i in one.index])
        got = one["whitened"].to_numpy()
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-9
        assert abs(one["explained"].iloc[0] - values[-number] / values.sum()) < 1e-12
        assert all(one.loc[i, "deviation"] == (apart[i] ** 2).sum() for i in one.index)


def test_counts_as_weights(spark):
    rows = [(0, [0.0, 0.0], ""), (1, [1.0, 0.0], ""), (2, [1.0, 0.0], ""), (3, [0.0, 2.0], "")]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA), by_count=True).toPandas()
    assert set(found["n"]) == {4} and found["identity_error"].max() < 1e-9
    assert abs(found.groupby("component")["whitened"].mean()).max() < 1e-9


def test_tables_without_variance_give_nothing(spark):
    assert whitening.whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [], "")], SCHEMA)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0


def test_shorter_vectors_and_huge_entries(spark):
    rows = [(1, [1.0], ""), (2, [1.0, 0.0], ""), (3, [3e38, 1.0], ""), (4, [-3e38, 5.0], "")]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(found["n"]) == {3} and len(found) == 4  # beside the huge entries, the second component vanishes
    assert found[found["vec_id"] == 1]["whitened"].tolist() == found[found["vec_id"] == 2]["whitened"].tolist()
