"""Near-duplicate embeddings against the cosines of all pairs."""

import numpy as np
import pytest

from courtlens.llm import vector_dedup

ROWS = "vec_id long, embedding array<double>, label int, space string"


def expected(rows, least_cosine):
    def usable(v):
        return v and None not in v and np.isfinite(v).all() and any(v)

    links = {i: set() for i in range(len(rows))}
    for i, (id_a, a, label, _) in enumerate(rows):
        for j, (id_b, b, other, _) in enumerate(rows[:i]):
            if None not in (id_a, id_b, label) and label == other and usable(a) and usable(b) and len(a) == len(b):
                a_, b_ = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
                if a_ @ b_ / np.linalg.norm(a_) / np.linalg.norm(b_) >= least_cosine:
                    links[i].add(j)
                    links[j].add(i)
    component = [r[0] for r in rows]
    for _ in rows:
        component = [min((component[j] for j in (i, *links[i])), key=lambda c: (c is None, c)) for i in range(len(rows))]
    return sorted(((r[0] is None, r[0] or 0), len(links[i]), component[i] or 0) for i, r in enumerate(rows))


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = []
    for size in [1] * 30 + [2] * 10 + [5, 40, 120]:
        centre = rng.standard_normal(16)
        vectors += [centre + rng.standard_normal(16) * 0.09 for _ in range(size)]
    rows = [(int(i), v.tolist(), int(i % 3), "x") for i, v in zip(rng.permutation(len(vectors)) + 100, vectors, strict=True)]
    rows += [(1000 + i, rows[5][1], rows[5][2], "equal") for i in range(50)]
    rows += [(2000, [1e200 * x for x in rows[6][1]], rows[6][2], "huge"), (2001, [1e-200 * x for x in rows[6][1]], rows[6][2], "tiny")]
    bad = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), *[1.0] * 15]]
    rows += [(3000 + i, v, 1, "bad") for i, v in enumerate(bad * 2)]
    rows += [(4000, [1.0] * 16, None, "no label"), (4001, [1.0] * 16, None, "no label"), (4002, [1.0, 1.0], 1, "short"), (4003, [1.0] * 16, 1, "long")]
    rows += [(None, rows[7][1], rows[7][2], "no id"), (4004, [2.0] * 16, 2, "repeated"), (4004, [2.0] * 16, 2, "repeated")]
    monkeypatch.setattr(vector_dedup, "PART_VECTORS", 16)
    got = vector_dedup.near_duplicates(spark.createDataFrame(rows, ROWS), 0.98).collect()
    assert sorted(((r.vec_id is None, r.vec_id or 0), r.n_links, r.component_id or 0) for r in got) == expected(rows, 0.98)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("vectors", [10, 10_000, 10**9])
def test_enough_tables_for_every_size(vectors):
    planes, tables = vector_dedup.tables_for(vectors, 0.98)
    assert 2**planes >= 4 * vectors and planes < 63 and (1 - (1 - np.arccos(0.98) / np.pi) ** planes) ** tables <= vector_dedup.MISSED


def test_empty_table_has_no_vectors(spark):
    assert vector_dedup.near_duplicates(spark.createDataFrame([], ROWS), 0.98).count() == 0
