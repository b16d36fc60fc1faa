"""Quality rules for documents: fixed limits, then robust outlier rejection per language and source.

Each document's statistics form a vector. For every language and source the minimum covariance determinant method fits
a centre and covariance to the three quarters of the documents that lie closest together, so that the junk it looks for
does not shape the estimate. Documents far from the centre by Mahalanobis distance are rejected. Everything runs as
Spark expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtlens.llm.columns import let
from courtlens.llm.storage import kept

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
#: Most words, of a hundred, that may lie in repeated windows of WINDOW words.
MOST_REPEATED = 20
WINDOW = 5

#: Statistics of the outlier test and the spread that each has at least, so that a source where a statistic is the same
#: for all clean documents does not reject the first small deviation.
FEATURES = {"word_length": 0.1, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.1}
#: Share of a group that the estimate is fitted to, and the factor that makes its covariance match that of the whole of
#: a normal group: the share over the chi-square distribution of six degrees at the share's quantile for four.
CORE_SHARE, CORE_FACTOR = 0.75, 1.49
#: Concentration steps; each lowers the determinant, and few are needed.
STEPS = 3
#: Largest squared distance of an accepted document: a normal one with four statistics exceeds it once in a billion.
MOST_DISTANCE = 48.0
GROUP = ["_lang", "_source"]


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def repeated_words(words: Column) -> Column:
    """Number of words in windows of WINDOW words that the text holds more than once."""
    windows = F.when(
        F.size(words) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))

    def places(by_hash: Column) -> Column:
        """Positions of the windows that have an equal neighbour when sorted by hash."""

        def equal(window: Column, i: Column) -> Column:
            return F.coalesce(F.get(by_hash, i)["hash"] == window["hash"], F.lit(False))

        again = F.filter(by_hash, lambda w, i: equal(w, i + 1) | F.when(i > 0, equal(w, i - 1)).otherwise(False))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        some = F.size(F.array_distinct(hashes)) < F.size(hashes)  # most texts have none and skip the sort
        return F.when(some, let(by_hash, lambda w: let(places(w), covered))).otherwise(0)

    return let(windows, count)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``. A null text has no words. Input columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    by_words = let(
        F.array_remove(F.split(whole, SPACE), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    measured = docs.drop(*STATISTICS).withColumns({
        "_words": by_words,
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"),
    })
    measured = measured.withColumns({c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")
    return measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def features() -> dict[str, Column]:
    """The statistics as rates on scales on which clean documents vary about alike."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(10 * F.col("n_symbols") / words) / 2,
        "dup_lines": F.log1p(10 * F.col("n_dup_lines") / words),
        "repeats": F.col("n_repeat_words") / words,
    }


def covariance_factor(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance for each group, from its sums ``n``, ``_s_i`` and ``_s_i_j``."""
    names = list(FEATURES)
    rows = rows.withColumns({f"_m_{a}": F.col(f"_s_{a}") / F.col("n") for a in names})
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = CORE_FACTOR * (F.col(f"_s_{b}_{a}") / F.col("n") - F.col(f"_m_{a}") * F.col(f"_m_{b}"))
            for c in names[:j]:
                value -= F.col(f"_l_{a}_{c}") * F.col(f"_l_{b}_{c}")
            # The least spread is added to the diagonal, which keeps every factor above zero.
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + FEATURES[a] ** 2) if a == b else value / F.col(f"_l_{b}_{b}")
            rows = rows.withColumn(f"_l_{a}_{b}", value)
    return rows.select(*GROUP, *(c for c in rows.columns if c.startswith(("_m_", "_l_"))))


def squared_distance() -> Column:
    """Mahalanobis distance, squared, of the features to the group's centre, by forward substitution."""
    solved: dict[str, Column] = {}
    for a in FEATURES:
        value = F.col(f"_x_{a}") - F.col(f"_m_{a}")
        for b, z in solved.items():
            value -= F.col(f"_l_{a}_{b}") * z
        solved[a] = value / F.col(f"_l_{a}_{a}")
    return sum((z * z for z in solved.values()), F.lit(0.0))


def grouped(measured: DataFrame, lang: str, source: str) -> DataFrame:
    return measured.withColumns(
        {"_lang": F.coalesce(F.col(lang).cast("string"), F.lit("")), "_source": F.coalesce(F.col(source).cast("string"), F.lit(""))}
        | {f"_x_{a}": x for a, x in features().items()}
    )


def fit_groups(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Fit centre and covariance for every language and source to the documents that pass the fixed limits.

    Starts from all documents of a group; each step keeps the core share that is nearest to the last estimate. Distances
    are compared in bands of a few percent, so a group needs one partial sum per band and never comes together in a task.
    """
    vectors = kept(grouped(measured, lang, source).select("base_failed", *GROUP, *(f"_x_{a}" for a in FEATURES))).filter(~F.col("base_failed"))
    names = list(FEATURES)
    sums = {"n": F.count("*")} | {f"_s_{a}": F.sum(f"_x_{a}") for a in names}
    sums |= {f"_s_{a}_{b}": F.sum(F.col(f"_x_{a}") * F.col(f"_x_{b}")) for i, a in enumerate(names) for b in names[i:]}
    estimate = covariance_factor(vectors.groupBy(*GROUP).agg(*(v.alias(k) for k, v in sums.items())))
    for _ in range(STEPS):
        band = F.floor(16 * F.log2(squared_distance() + 0.01)).alias("band")
        # Written before the windows, so that a large group sends them one row per band, not one per band and partition.
        banded = kept(vectors.join(kept(estimate), GROUP).groupBy(*GROUP, band).agg(*(v.alias(k) for k, v in sums.items())))
        before = F.sum("n").over(W.partitionBy(*GROUP).orderBy("band")) - F.col("n")
        total = F.sum("n").over(W.partitionBy(*GROUP))
        core = banded.withColumn("before", before).withColumn("total", total).filter(F.col("before") < CORE_SHARE * F.col("total"))
        estimate = covariance_factor(core.groupBy(*GROUP).agg(*(F.sum(k).alias(k) for k in sums)))
    return kept(estimate)


def judge(measured: DataFrame, estimate: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``kept``: false where the fixed limits fail or the document is an outlier of its language and source.

    Null languages and sources form groups of their own. All rows stay, repeated ones included. Columns that start with
    an underscore are this module's own.
    """
    near = F.coalesce(squared_distance() <= MOST_DISTANCE, F.lit(True))
    judged = grouped(measured.drop("kept"), lang, source).join(estimate, GROUP, "left")
    return judged.select(*(f"`{c}`" for c in measured.columns if c != "kept"), F.when(F.col("base_failed"), False).otherwise(near).alias("kept"))
