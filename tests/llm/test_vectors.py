"""Hard negatives and whitening against plain computations over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtally.config import prepare_session
from viewtally.llm import hard_negatives, jobs, whitening

SCHEMA = "vec_id long, label int, vector array<double>, score string"


def made_up_vectors(size: int = 400, length: int = 6) -> list[tuple]:
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((size, length)).round(1)
    vectors[5:40] = vectors[5]  # a group of copies: many equal scores
    rows = [(n, int(rng.integers(0, 3)), v.tolist(), "kept") for n, v in enumerate(vectors)]
    nothing = [None] * length
    return rows + [(1000, 1, None, ""), (1100, 1, nothing, ""), (1200, None, [1.0] * length, ""), (None, 1, [1.0] * length, ""),
                   (1300, 1, [float("nan")] + [1.0] * (length - 1), ""), (1400, 1, [float("inf")] * length, ""), (1500, 1, [], ""),
                   (1600, 9, [1.0] * length, "the only row of its label")]


def plain_hard_negatives(rows: list[tuple], every: int) -> set[tuple]:
    usable = [(i, l, np.floor(16 * np.array(v)).astype(int)) for i, l, v, _ in rows
              if None not in (i, l, v) and v and None not in v and np.isfinite(v).all()]
    found = set()
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, l) for i, l, other in usable if i != anchor)
        for fall, positive, _ in [s for s in scored if s[2] == label][:5]:
            within = [s for s in scored if s[2] != label and 80 * -fall <= 100 * -s[0] <= 100 * -fall][:5]
            found |= {(anchor, positive, n, i, -fall, -s) for n, (s, i, _) in enumerate(within, 1)}
    return found


@pytest.mark.parametrize("anchor_bytes, scores, waiting", [(1 << 23, 1 << 22, 1 << 20), (500, 64, 10)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, anchor_bytes, scores, waiting):
    for name, value in {"ANCHOR_BYTES": anchor_bytes, "SCORES": scores, "WAITING": waiting}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors()
    table = prepare_session(spark).createDataFrame(rows, SCHEMA)
    mined = hard_negatives.mine(spark, table, F.col("vec_id") % 20 == 0, lambda c: F.floor(16 * c)).collect()
    assert len(mined) == len(set(mined)) and {tuple(r) for r in mined} == plain_hard_negatives(rows, 20)


def test_hard_negatives_of_odd_tables(spark):
    table = prepare_session(spark).createDataFrame(made_up_vectors(), SCHEMA)
    none = hard_negatives.mine(spark, table.limit(0), F.lit(True), F.floor)
    assert none.isEmpty() and none.columns[0] == "anchor_id"
    twice = spark.createDataFrame([(1, 0, [2.0], ""), (1, 0, [2.0], ""), (2, 0, [3.0], ""), (3, 1, [3.0], ""), (3, 1, [3.0], "")], SCHEMA)
    mined = hard_negatives.mine(spark, twice, F.col("vec_id") == 1, F.floor).collect()
    assert [tuple(r)[:4] for r in sorted(mined)] == [(1, 2, 1, 3), (1, 2, 2, 3)]


def test_corrections_solve_their_equations(monkeypatch):
    monkeypatch.setattr(whitening, "CORRECTION_STEPS", 60)
    monkeypatch.setattr(whitening, "CORRECTED", 1e-12)
    rng = np.random.default_rng(1)
    half = rng.standard_normal((30, 30))
    matrix, known = half @ half.T, np.linalg.qr(rng.standard_normal((30, 4)))[0]
    values, residuals = np.array([3.0, 60.0]), rng.standard_normal((30, 2))
    found = whitening._corrections(lambda x: matrix @ x, values, residuals, known)
    across = np.eye(30) - known @ known.T
    for value, residual, x in zip(values, residuals.T, found.T):
        assert np.allclose(across @ (matrix - value * np.eye(30)) @ x, -across @ residual, atol=1e-6)


@pytest.mark.parametrize("length, wanted", [(300, 12), (64, 32), (5, 32)])
def test_components_are_exact_to_double_precision(length, wanted):
    rng = np.random.default_rng(length)
    x = rng.standard_normal((2000, length)) @ rng.standard_normal((length, length))
    matrix = x.T @ x / len(x)
    values, vectors = whitening.principal_components(lambda v: matrix @ v, length, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors_equal_plain_computation(spark):
    rows = [r for r in made_up_vectors()]
    table = prepare_session(spark).createDataFrame(rows, SCHEMA)
    found = whitening.whiten(spark, table, lambda c: F.floor(64 * c) + 1000000, components=4).collect()
    usable = {(i, s): np.floor(64 * np.array(v)) for i, _, v, s in rows if v and None not in v and np.isfinite(v).all()}
    x = np.array(list(usable.values()))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (x - x.mean(0)) @ vectors / np.sqrt(values)
    deviation = np.square(len(x) * x - x.sum(0)).sum(1)
    at = {key: n for n, key in enumerate(usable)}
    assert len(found) == 4 * len(usable)
    for row in found:
        n, c = at[row["row"]["vec_id"], row["row"]["score"]], row["component"] - 1
        assert (row["n"], row["deviation"]) == (len(x), deviation[n])
        assert abs(abs(row["whitened"]) - abs(plain[n, c])) < 1e-9
        assert abs(row["explained"] - values[c] / values.sum()) < 1e-12 and row["identity_error"] < 1e-9


def test_whitening_of_odd_tables(spark):
    table = prepare_session(spark).createDataFrame(made_up_vectors(), SCHEMA)
    assert whitening.whiten(spark, table.limit(0), F.floor).isEmpty()
    assert whitening.whiten(spark, table.where("vec_id between 5 and 39"), F.floor).isEmpty()  # all equal
    line = spark.createDataFrame([(n, 0, [float(n), 2.0 * n, 5.0], "") for n in range(10)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(spark, line, F.floor).collect()} == {1}
    far = spark.createDataFrame([(0, 0, [2.0 ** 50, 0.0], ""), (1, 0, [0.0, 1.0], "")], SCHEMA)  # beyond 64 bits
    assert {int(r["deviation"]) for r in whitening.whiten(spark, far, F.floor).collect()} == {2 ** 100 + 1}


def test_queries_cover_every_usable_vector(spark, odd):
    usable = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").count()
    white = jobs.whitened_embeddings(spark, odd)
    assert white.count() == 32 * usable and white.where("identity_error > 0.0001 or deviation is null").isEmpty()
    assert jobs.embedding_hard_negatives(spark, odd).where("rank > 5 or negative_score > positive_score").isEmpty()
