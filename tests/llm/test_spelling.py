"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from courtlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least_chars, least_count):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= least_chars and n >= least_count}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows, key=lambda r: r[0])


def made_texts():
    """Words in chains of variants, each some times rarer than the one before."""
    rng = random.Random(4)
    texts = [None, "", "1234 ... 你好", "Straßen你straßen ÉCOLES écoles Ÿcoles", "aaaaaaa aaaaaa aaaaaaaa " * 9, "x" * 3000 + " ", "Größen, " * 600_000]
    for _ in range(60):
        word = "".join(rng.choices("abéÿÀz", k=rng.randint(5, 9)))
        for n in (400, 70, 12, 5):
            texts.append(" ".join([rng.choice([word, word.capitalize()])] * rng.choice([n, n, 3])))
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abzé") + word[i:], word[:i] + rng.choice("abzé") + word[i + 1 :]])
    return texts


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROUND_CELLS", 37)  # several rounds, whose borders lie inside word lengths
    texts = made_texts()
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n long, word string")
    rows = sorted((tuple(r) for r in spelling.spelling_variants(docs).collect()), key=lambda r: r[0])
    assert rows == expected(texts, 6, 5) and len({r[2] for r in rows}) < len(rows)


def test_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
