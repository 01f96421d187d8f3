import numpy as np
import pytest

from eventlens.llm import jobs
from eventlens.llm.whitening import Scatter, in_steps, products, whitened

SCHEMA = "vec_id long, embedding array<float>, n string, key string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if c is None else float(c) for c in r], "x", "y")
                                  for i, r in enumerate(rows)], SCHEMA)


def test_products_from_bit_planes_are_exact():
    rng = np.random.default_rng(2)
    for n, top in ((1, 5), (63, 1), (200, 3000), (130, 1 << 44)):
        values = rng.integers(0, top + 1, (n, 5))
        values[:, 3] = 0
        exact = values.astype(object)
        assert (products(values) == exact.T @ exact).all()
        shifted = Scatter(5)
        shifted.add(values - top // 2)
        low = exact - top // 2
        assert (shifted.products == low.T @ low).all() and (shifted.sums == low.sum(axis=0)).all() and shifted.n == n


def made(rng, n=300, size=12):
    return rng.normal(0, 0.3, (n, size)) @ rng.normal(0, 1, (size, size)) * 0.3 + 0.2


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = np.float32(made(rng)).tolist()
    good += good[:20]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    vectors(spark, good + odd).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = jobs.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(rows) == 8 * len(good)
    x = np.floor(1024 * np.array(good)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    white = np.zeros((n, 8))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x[r.vec_id].tolist(), sums.tolist()))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
    assert np.abs(white.T @ white / n - np.eye(8)).max() < 1e-9
    # each component is an eigenvector's: the covariance with x is the direction times the spread
    directions = centred.T @ white / n / np.sqrt(values[:8])
    assert np.abs(covariance @ directions - directions * values[:8]).max() < 1e-6 * values[0]


def test_lengths_constants_and_far_components(spark):
    rng = np.random.default_rng(4)
    rows = [[*r, 1.0] for r in made(rng, 50, 3).tolist()] + made(rng, 40, 2).tolist() + [[7.0]] + [[1e30, 0.5, 1], [0, 1, 0], [3, 3, 1]]
    found = {r.vec_id: r for r in whitened(vectors(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert {(len(rows[i]), r.n, len(r.whitened)) for i, r in found.items()} == {(4, 50, 4), (2, 40, 2), (1, 1, 1), (3, 3, 3)}
    assert all(found[i].whitened[3] is None and None not in found[i].whitened[:3] for i in range(50))
    assert found[90].whitened == [None] and found[90].deviation == 0 and found[90].identity_error is None
    assert in_steps(np.array([-0.0001, 1e300])).tolist() == [99_999, (1 << 45) + 100_000]


def test_empty_table(spark):
    assert whitened(vectors(spark, [])).count() == 0
    assert whitened(vectors(spark, [None, []])).count() == 0
