"""Links between vectors and whitening, against plain numpy over all rows."""

import numpy as np
import pytest
from corpus import rows_of

from tillroll.llm.eigen import count_above, largest_eigenpairs
from tillroll.llm.vector_links import link_vectors
from tillroll.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long, unit string"
NAN, INF = float("nan"), float("inf")


def vectors(spark, dims=6):
    """Clusters, copies and single vectors of three labels, and rows that can't be linked."""
    rng, found = np.random.default_rng(3), []
    for centre in rng.standard_normal((12, dims)):
        label = int(rng.integers(0, 3))
        found += [((centre + rng.standard_normal(dims) * 0.25) * rng.uniform(0.5, 9), label) for _ in range(25)]
    found += [(found[0][0], found[0][1])] * 40 + [(rng.standard_normal(dims), 1) for _ in range(60)]
    rows = [(i, v.astype(np.float32).tolist(), label, i, "x") for i, (v, label) in enumerate(found)]
    first = rows[0][1]
    odd = [None, [], [0.0] * dims, [None, *first[1:]], [NAN, *first[1:]], [INF, *first[1:]], first[:-1]]
    rows += [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(2000, first, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def complete(row, dims=6):
    v = row["embedding"]
    return v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("cell_rows", [4096, 20])
def test_links_equal_all_pairs(spark, cell_rows):
    frame = vectors(spark)
    rows = rows_of(frame)
    usable = [r for r in rows if complete(r) and any(r["embedding"]) and r["label"] is not None]
    x = np.array([r["embedding"] for r in usable], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label, low = np.array([r["label"] for r in usable]), np.array([r["vec_id"] for r in usable])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    for _ in usable:
        low = np.minimum(low, np.where(linked, low[None, :], 10**9).min(axis=1))
    want = {r["vec_id"]: (0, r["vec_id"], True) for r in rows}
    want |= {r["vec_id"]: (int(n), int(c), bool(c == r["vec_id"])) for r, n, c in zip(usable, linked.sum(axis=1), low)}
    found = rows_of(link_vectors(frame, cell_rows=cell_rows))
    assert len(found) == len(rows) and linked.sum() > 1000
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == want


def test_rows_that_repeat_a_vec_id_or_have_none_count_as_rows(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [2.0, 0.1], 1), (7, [0.0, 1.0], 1), (None, [-1.0, 0.0], 1)]
    found = rows_of(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    got = sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"])) for r in found)
    assert got == [("5", 2, "5"), ("5", 2, "5"), ("7", 0, "7"), ("None", 0, "None"), ("None", 2, "5")]


def test_whitened_vectors_equal_a_direct_solution(spark):
    frame = vectors(spark)
    rows = [r for r in rows_of(frame) if complete(r)]
    x = np.floor(256 * np.array([r["embedding"] for r in rows], np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = (x - sums / n) @ axes / np.sqrt(values)
    found = {(r["vec_id"], r["component"]): r for r in rows_of(whiten(frame))}
    assert len(found) == 4 * len(rows)
    signs = [np.sign(found[rows[0]["vec_id"], k + 1]["whitened"] * white[0, k]) for k in range(4)]
    for r, own, w in zip(rows, x, white):
        for k in range(4):
            got = found[r["vec_id"], k + 1]
            assert (got["n"], int(got["deviation"])) == (n, int(((n * own - sums) ** 2).sum()))
            assert abs(got["whitened"] * signs[k] - w[k]) < 1e-9 and got["identity_error"] < 1e-9
            assert abs(got["explained"] - values[k] / np.trace(covariance)) < 1e-12


@pytest.mark.parametrize(
    "values", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None, [NAN, 1.0]], [[1e30, 0.0], [-1e30, 0.0], [1e30, 1.0]]]
)
def test_whitening_of_few_equal_or_huge_vectors(spark, values):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    distinct = {tuple(v) for v in values if v and np.isfinite(v).all()}
    assert (len(rows_of(whiten(frame))) > 0) == (len(distinct) > 1)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("kind", ["even", "steep", "low rank", "repeated"])
def test_eigenpairs_and_counts(kind):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((200, 40))
    if kind == "steep":
        x *= 10.0 ** -np.arange(40)[None, :].clip(0, 7)
    if kind == "low rank":
        x[:, 3:] = 0
    a = np.diag(np.repeat([5.0, 2.0], 20)) if kind == "repeated" else x.T @ x
    want = np.linalg.eigvalsh(a)[::-1]
    for shift in (want[0] / 2, want[1] * 1.01, want[-1] / 2 - 1):
        assert count_above(a, shift) == (want > shift).sum()
    values, columns = largest_eigenpairs(a, 4)
    assert len(values) == (3 if kind == "low rank" else 4)
    assert np.allclose(values, want[: len(values)], rtol=1e-9)
    assert np.abs(a @ columns - columns * values).max() < 1e-12 * want[0]
