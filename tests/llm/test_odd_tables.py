"""Empty tables, repeated and missing ids, and clashing column names; the whole pipeline on invented rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtlens.llm import chat, jobs, licenses, line_dedup, quality, records, simhash, span_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words=80):
    text = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(text))


def as_rows(texts):
    return [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts]


@pytest.mark.parametrize("operator", [
    lambda docs: quality.judge(quality.with_statistics(docs), quality.fit_groups(quality.with_statistics(docs))),
    line_dedup.drop_boilerplate,
    span_dedup.drop_repeated_passages,
    licenses.find_licenses,
    lambda docs: simhash.near_duplicates(docs, 3, 3),
    lambda docs: simhash.keep_one_of_each(docs, 3, 3),
])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_no_turns_and_no_token_files(spark, scratch):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    records.write_records(spark.createDataFrame([], DOCS), jobs.vocabulary_file(), 2, f"{scratch}/files")
    assert records.write_index(spark, f"{scratch}/files", f"{scratch}/index").count() == 0


def test_verdicts_do_not_depend_on_other_columns(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame(as_rows([*((i, prose(rng)) for i in range(40)), (40, "# $ % " * 40 + prose(rng)), (41, None)]), DOCS)
    clashing = docs.withColumns({c: F.lit("own") for c in ("m_symbols", "x_symbols", "l_symbols_symbols", "s_symbols", "n", "band", "kept")})

    def verdicts(docs):
        measured = quality.with_statistics(docs)
        judged = quality.judge(measured, quality.fit_groups(measured))
        return judged.columns, {r.doc_id: r.kept for r in judged.collect()}

    columns, kept = verdicts(clashing)
    assert kept == verdicts(docs)[1] == {i: i < 40 for i in range(42)}
    assert {"m_symbols", "x_symbols"} < set(columns)


def test_documents_that_share_an_id_stay_apart(spark):
    rng = random.Random(2)
    a, b, c = (prose(rng) for _ in range(3))
    rows = [(5, a), (5, b), (5, b), (7, a), (3, c), (5, c), (None, a), (8, None), (9, "")]
    docs = spark.createDataFrame(as_rows(rows), DOCS)
    kept = simhash.keep_one_of_each(docs, 3, 3)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(5, a), (5, b), (3, c), (None, a), (8, None)])
    assert kept.columns == docs.columns


def test_passages_with_repeated_and_missing_ids(spark):
    rng = random.Random(3)
    passage, first, second = prose(rng, 90), prose(rng, 45), prose(rng, 45)
    rows = [(1, f"{first} {passage}", "x"), (2, f"{second} {passage}", "x"), (2, f"{second} {passage}", "x"), (None, passage, "x")]
    got = span_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, removed string")).collect()
    assert Counter((r.doc_id, r.text.strip()) for r in got) == Counter({(1, f"{first} {passage}"): 1, (2, second): 2, (None, passage): 1})


def test_boilerplate_equals_a_count_of_pages(spark):
    rng = random.Random(4)
    lines = [f"line {i}" for i in range(60)] + ["", " \t"]
    weights = [60 / (i + 1) for i in range(len(lines))]
    rows = [(i, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))), rng.choice(["a", "a", "a", "b", None])) for i in range(400)]
    pages, carried = defaultdict(set), defaultdict(set)
    for _, text, site in rows:
        pages[site].add(text)
        for line in text.split("\n"):
            carried[site, line].add(text)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n_dropped_lines int")
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_boilerplate(docs, ratio=0.1, least_pages=3).collect()}
    for i, text, site in rows:
        left = [x for x in text.split("\n") if not x.strip() or len(carried[site, x]) <= max(2, 0.1 * len(pages[site]))]
        assert got[i] == ("\n".join(left), text.count("\n") + 1 - len(left))


def test_pipeline_packs_what_each_stage_keeps(spark, scratch):
    rng = random.Random(5)
    clean = [prose(rng, 120) for _ in range(60)]
    passage = prose(rng, 90)
    texts = [(i, f"Site menu\n{t}") for i, t in enumerate(clean)]
    texts += [(100, f"Site menu\n{clean[0]}"), (101, "too short"), (102, None), (103, f"{prose(rng)} {passage}"), (104, f"{prose(rng)} {passage}")]
    spark.createDataFrame(as_rows(texts), DOCS).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {*range(60), 103, 104}
    length = Counter()
    for r in pieces:
        length[r.doc_id] += r.length
    assert length[104] < 0.7 * length[103]

    empty = f"{scratch}/empty"
    spark.createDataFrame([], DOCS).write.parquet(f"{empty}/documents.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
