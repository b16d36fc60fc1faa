"""Deduplication, packing, neighbours and token files against brute force."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtlens.llm import components, jobs, line_dedup, neighbours, packing, records, simhash, span_dedup

DOCS = "doc_id long, text string, source string"


def sentences(rng, n):
    return [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(6, 12))).capitalize() + "." for _ in range(n)]


def test_components_equal_a_plain_search(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2100)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in got} == {x: find(x) for x in linked} and len(got) == len(linked)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "One two", "one TWO"]
    for _ in range(60):
        base = " ".join(sentences(rng, 12)).split()
        for _ in range(rng.choice([1, 1, 2, 6])):
            near = list(base)
            near[rng.randrange(len(near))] = "other"
            texts.append(" ".join(near))
    prints = {i: simhash.fingerprint(t, 3) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (None, "One two", 1)], "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(docs, 3, 3).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs, 3, 3)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(component.values()))
    assert kept.filter("doc_id is null").count() == 1


def test_fingerprint_bits_are_set_by_most_hashes():
    from xxhash import xxh64_intdigest

    text = " ".join(str(i % 700) for i in range(1500)) + " ABC Éa"
    words = text.replace("ABC", "abc").split()  # only A to Z become lower case
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_repeated_passages_go_after_their_first_document(spark):
    rng = random.Random(3)
    passage = " ".join(sentences(rng, 7))
    own = [" ".join(sentences(rng, 6)) for _ in range(40)]
    rows = [(i, f"{t} {passage} {t[::-1]}" if i % 4 == 1 else t, "s") for i, t in enumerate(own)] + [(90, None, "s"), (91, "", "s"), (92, "Yes. No.", "s"), (93, "Yes. No.", "s")]
    got = {r.doc_id: r for r in span_dedup.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].text == rows[1][1] and len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i].text == (text.replace(passage + " ", "") if i % 4 == 1 and 1 < i < 40 else text)


@pytest.mark.parametrize("lengths", [(6, 16), (3, 4), (2, 3, 2)])
def test_passages_copied_from_mid_sentence_lose_their_whole_sentences(spark, lengths):
    words = iter(f"w{i}" for i in range(1000))

    def some(n):
        return " ".join(next(words) for _ in range(n))

    whole = " ".join(f"{some(n)}." for n in lengths)
    part = some(31)
    rows = [(i, f"{some(9)}. {some(4)} {part}. {whole} {some(20)}.", "s") for i in range(3)]
    got = {r.doc_id: r for r in span_dedup.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == rows[i][1].replace(whole + " ", "") for i in (1, 2))


def test_overlapping_spans_of_one_text_are_no_repeats(spark):
    text = "One two three four. Five six seven eight nine. Ten eleven twelve thirteen. More words that end the text here."
    assert [r.text for r in span_dedup.drop_repeated_passages(spark.createDataFrame([(1, text, "s")], DOCS)).collect()] == [text]


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(i, f"Menu\nown line {i}\n\nrare {i // 3}", f"site{i % 2}") for i in range(200)] + [(i, "Menu\nx", "small") for i in range(200, 203)]
    rows += [(300, None, None), (301, "", None)] + [(i, "copied page\nall alike", "site0") for i in range(400, 450)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, site in rows:
        cut = (site or "").startswith("site") and i < 200
        assert (got[i].text, got[i].n_dropped_lines) == (text.removeprefix("Menu\n") if cut else text, int(cut))


def test_packing_places_every_piece_once_and_wastes_little(spark):
    rng = random.Random(4)
    lengths = [rng.choice([1, 3, 40, 100, 512, 1024, rng.randint(1, 1024)]) for _ in range(3000)] + [None, 0, 2000]
    pieces = spark.createDataFrame([(i % 2990, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    placed, lost = defaultdict(list), 0
    for r in packing.pack(pieces, 1024).collect():
        placed[r.sequence_id].append((r.offset, r.length))
    lost = placed.pop(None)
    assert len(lost) == 3 and sum(map(len, placed.values())) == 3000
    for rows in placed.values():
        ends = 0
        for offset, length in sorted(rows):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert len(placed) <= 1.01 * sum(n for n in lengths[:3000]) / 1024 + 1
    assert packing.pack(pieces.limit(0), 1024).count() == 0


def test_fullest_combination_leaves_the_least_slack():
    rng = random.Random(5)
    for _ in range(200):
        available = dict(Counter(rng.randint(1, 40) for _ in range(rng.randint(1, 9))))
        chosen = packing.fullest(available, 60)
        sums = {max(available)}
        rest = Counter(available) - Counter([max(available)])
        for length in rest.elements():
            sums |= {s + length for s in sums if s + length <= 60}
        assert sum(k * n for k, n in chosen.items()) == max(sums) and all(n <= available[k] for k, n in chosen.items())


def test_documents_are_cut_only_beyond_the_capacity(spark):
    docs = spark.createDataFrame([(0, "a b c d e f g h i"), (1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(packing.cut_documents(docs, jobs.vocabulary_file(), 4, 2).collect())
    assert [(r.doc_id, r.piece, r.start, r.length) for r in got] == [(0, 0, 0, 2), (0, 1, 2, 4), (0, 2, 6, 4), (1, 0, 0, 3), (2, 0, 0, 1)]


def test_neighbours_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((10, 32))[rng.integers(0, 10, 3000)] + 0.4 * rng.standard_normal((3000, 32))
    vectors[100:160] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 32), (5200, [float("nan")] * 32), (5300, [None] * 32), (5400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert sorted(got) == list(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        true = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in enumerate(vectors) if i != q)[:10]
        assert found == sorted(found) and len(found) == 10
        hits += len({i for _, i in found} & {i for _, i in true})
    assert hits >= 0.9 * 10 * len(got)
    assert [i for _, i in got[0]] == list(range(100, 110))
    assert neighbours.nearest(table.limit(0), F.lit(True), 10).count() == 0


def test_neighbours_recall_without_clusters(spark):
    vectors = np.random.default_rng(7).standard_normal((2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()}
    true = {(q, int(i)) for q in range(0, 2000, 20) for i in np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:11]}
    assert len(got) == len(true) and len(got & true) >= 0.9 * len(true)


@pytest.mark.parametrize("n", [2, 5, 14, 30])
def test_queries_over_few_vectors_find_as_many_as_there_are(spark, n):
    rows = [(i, [float(i * i), 1.0]) for i in range(n)] + [(0, [0.0, 1.0])] * 12  # the query is repeated
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 10).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(i, i, float(i * i)) for i in range(1, min(n, 11))]


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(jobs.vocabulary_file())
    docs = [(i, f"text {i}\n" * (i % 5) or None) for i in range(300)]
    folder, index = str(tmp_path / "files"), str(tmp_path / "index")
    records.write_records(spark.createDataFrame(docs, "doc_id long, text string").orderBy(F.rand(1)), jobs.vocabulary_file(), 2, folder)
    start = 0
    places = {r.doc_id: r for r in records.write_index(spark, folder, index).collect()}
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in records.read_records(spark, folder).collect()}
    for i, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert read[i] == ids and places[i].start == start
        with open(Path(folder) / places[i].file, "rb") as file:
            assert records.read_at(file, places[i].offset)[1].tolist() == ids
        start += len(ids)


def test_files_follow_each_other_by_number(spark, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_FILES", 10)
    numbers = [0, 1, 9, 10, 11, 25, 99_998, 99_999, 100_000, 100_001]
    files = spark.createDataFrame([(f"part-{n:05d}-x.c000.txt", n + 1) for n in reversed(numbers)], "file string, tokens long")
    got = {r.file: r.earlier for r in records.tokens_before(files).collect()}
    assert got == {f"part-{n:05d}-x.c000.txt": sum(m + 1 for m in numbers[:i]) for i, n in enumerate(numbers)}


def test_a_damaged_record_is_noticed():
    record = records.frame(7, np.arange(5), 2)
    assert records.unframe(record, 0)[0] == 7
    for at in range(len(record) - 1):
        with pytest.raises((ValueError, records.struct.error)):
            records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :], 0)
    assert crc32(b"") == 0
