"""The Merkle manifest against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courtlens.llm import jobs, manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(level, proofs):
    """Top of a tree over the digests; the siblings of each leaf are added to its proof."""
    under = [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [level[j] for j in run if j != i]
        level, under = [h(*(level[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return level[0]


def expected(rows):
    """Leaf, subroot, root and siblings of each row (doc_id, source, text), in the order of the tree."""
    def framed(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for doc_id, source, text in rows:
        leaf = h(*(framed(v) for v in (doc_id, source, text)))
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops, proofs = [], {}
    for name in names:
        groups[name].sort()
        proofs[name] = [[] for _ in groups[name]]
        tops.append(climb([leaf for *_, leaf in groups[name]], proofs[name]))
    above = [[] for _ in names]
    root = climb(tops, above)
    return sorted((leaf, top, root, "".join(proof + more)) for name, top, more in zip(names, tops, above, strict=True)
                  for (*_, leaf), proof in zip(groups[name], proofs[name], strict=True))


def made_rows(sizes):
    rng = random.Random(5)
    rows = [(i, source, rng.choice([None, "", "a", "Größe 12", "x" * 5000])) for source, n in sizes.items() for i in range(n)]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("sizes", [
    {"b": 4200, "a": 1, "ä": 17, None: 16, "": 256, "hot": 4096},
    {f"site {i}": 1 + i % 3 for i in range(300)},
    {"only": 1},
])
def test_manifest_equals_a_plain_tree(spark, scratch, sizes):
    made = [*made_rows(sizes), (None, "b", "no id"), (None, "b", "no id")] if "b" in sizes else made_rows(sizes)
    rows = spark.createDataFrame(made, "doc_id long, source string, text string").withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = manifest.with_proofs(rows.withColumn("root", F.lit(1)), scratch).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.siblings for s in r.proof)) for r in got) == expected(made)
    assert all(r.folded == r.root for r in got)


def test_log_positions_follow_the_order_of_completion():
    for leaves in (1, 2, 16, 17, 255, 257, 4096):
        written = list(manifest.completed(["x"] * leaves, 0, 0, leaves))
        assert [manifest.position(level, i, leaves) for level, i, _ in written] == list(range(len(written)))


def test_audit_finds_changed_rows_only(spark):
    rows = [(i, "s", "en", 3, "Abc", "Abc" if i % 7 else "abc") for i in range(50)] + [(99, None, None, None, None, None)]
    got = jobs.copy_audit(spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string")).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(0, 50, 7)) and len(got) == 51


def test_empty_table_has_an_empty_manifest(spark, scratch):
    rows = spark.createDataFrame([], "doc_id long, source string, leaf string")
    got = manifest.with_proofs(rows, scratch)
    assert got.columns == ["doc_id", "source", "leaf", "subroot", "root", "proof"] and got.count() == 0
