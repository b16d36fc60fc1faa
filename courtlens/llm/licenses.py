"""Licence notices in documents: a trained classifier of paragraphs, confirmed against templates.

A logistic regression over hashed word n-grams tells the licence families and ordinary text apart. It is fitted to
variations of the notices below and to a bounded sample of the corpus; how sure it must be of each family is calibrated
on other variations and another sample. A prediction counts if the paragraph also shares enough word pairs with a template of the family.
Where none is confirmed, but the classifier is sure that the paragraph is no ordinary text, the licence is of an unknown family.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.llm.columns import let
from courtlens.llm.storage import kept

#: Short notices by which works name their licence.
NOTICES = {
    "AGPL": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights-reserved": ["All rights reserved."],
}
FAMILIES = sorted(NOTICES)
#: Notices of other licences, from which the classifier learns what all notices have in common.
OTHER_NOTICES = [
    "Licensed under the Eclipse Public License 2.0.",
    "Released under the ISC License.",
    "Released under the zlib License.",
    "Released under the Artistic License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence.",
    "This work is licensed under the Open Database License.",
    "This program is made available under the terms of the Academic Free License, version 3.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
    "This is free and unencumbered software released into the public domain.",
    "To the extent possible under law, the author has dedicated this work to the public domain.",
    "The use of this software is governed by the terms of the license agreement.",
]
#: Ordinary sentences with words of notices.
MENTIONS = [
    "The driver had no license and was fined.",
    "She renewed her driving licence at the office last week.",
    "The dealer is licensed to sell cars in this state.",
    "He is a licensed electrician and was available to help you.",
    "The restaurant lost its liquor license under the new law.",
    "The board can revoke the license of a doctor.",
    "They asked for permission to build a bridge.",
    "Permission was granted by the judge to leave the city.",
    "The company was granted a license to drill for oil.",
    "The book was released in the spring and distributed to all schools.",
    "The general public knows that the work is free.",
    "All visitors have rights, and some seats are reserved.",
    "The terms of the agreement were published by the city.",
    "A license is required to fish or to hunt in the park.",
    "The lawyer wrote about copyright and the public domain.",
    "You may not use the pool without a license from the city.",
]
OTHER, ORDINARY = float(len(FAMILIES)), float(len(FAMILIES) + 1)
UNKNOWN = "unknown"
#: Lines with these words may be notices, and are not sampled as ordinary text.
NAMING = "(?i)licen[sc]|copyright|permission|public domain"
#: Hashed n-grams of one word and two words.
HASHES = 1 << 12
#: Paragraphs of the corpus that the classifier is fitted to, and as many that calibrate it, at most.
SAMPLED_PARAGRAPHS = 2_000
#: Least probability of a family, unless the calibration asks for more.
LEAST_PROBABILITY = 0.5
#: Share of a template's word pairs or of the paragraph's that both must have.
LEAST_SHARED = 0.5
#: A line of the corpus with so many word pairs of a template, and the share above, is no ordinary text.
LEAST_PAIRS = 2


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def ngrams(words: Column, n: int) -> Column:
    def joined(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.when(F.size(words) >= n, let(words, joined)).otherwise(F.array().cast("array<string>"))


def hashed(paragraphs: DataFrame) -> DataFrame:
    """Add the n-gram vector of the column ``words``."""
    grams = paragraphs.withColumn("grams", F.concat("words", ngrams(F.col("words"), 2)))
    return HashingTF(numFeatures=HASHES, inputCol="grams", outputCol="features").setBinary(True).transform(grams).drop("grams")


def shared(paragraph: Column, template: Column) -> Column:
    """Share of word pairs that two texts have in common, of the one with fewer."""
    fewer = F.least(F.size(paragraph), F.size(template))
    return F.when(fewer > 0, F.size(F.array_intersect(paragraph, template)) / fewer).otherwise(F.lit(0.0))


def templates() -> Column:
    """The word pairs of each notice of each family."""
    return F.array(*(F.array(*(ngrams(words(F.lit(t)), 2) for t in NOTICES[f])) for f in FAMILIES))


def resembles_notice(line: Column) -> Column:
    others = F.array(*(ngrams(words(F.lit(t)), 2) for t in OTHER_NOTICES))

    def alike(pairs: Column) -> Column:
        return F.exists(F.concat(F.flatten(templates()), others), lambda t: (F.size(F.array_intersect(pairs, t)) >= LEAST_PAIRS) & (shared(pairs, t) >= LEAST_SHARED))

    return let(ngrams(line, 2), alike)


def train(lines: DataFrame) -> tuple[LogisticRegressionModel, list[float]]:
    """Fit the classifier, and find the probability that it must give each family, and last any licence at all.

    ``lines`` has the columns ``doc_id``, ``line`` and ``text``. Ordinary text is a sample of those that name no licence
    and resemble no notice. A family must be as likely as the likeliest ordinary line, but no likelier than its own notices.
    """
    known = [(float(i), text) for i, f in enumerate(FAMILIES) for text in NOTICES[f]]
    known += [(OTHER, text) for text in OTHER_NOTICES] + [(ORDINARY, text) for text in MENTIONS]
    notices = lines.sparkSession.createDataFrame(known, "label double, text string")

    def varied(step: int) -> DataFrame:
        """Variations that leave out every ``step``-th word, or none."""
        gaps = notices.select("label", words(F.col("text")).alias("all"), F.explode(F.sequence(F.lit(0), F.lit(step))).alias("gap"))
        return gaps.select("label", F.filter("all", lambda w, i: i % step != F.col("gap")).alias("words"))

    unnamed = lines.filter(~F.col("text").rlike(NAMING)).orderBy(F.xxhash64("doc_id", "line"), "text").limit(2 * SAMPLED_PARAGRAPHS)
    sample = kept(unnamed.select(F.lit(ORDINARY).alias("label"), words(F.col("text")).alias("words"), (F.col("line") % 2 == 0).alias("held")))
    sample = sample.filter(~resembles_notice(F.col("words")))
    fitted = kept(varied(7).union(sample.filter(~F.col("held")).select("label", "words")).coalesce(1))  # a few thousand rows
    model = LogisticRegression(regParam=3e-3, maxIter=40, family="multinomial").fit(hashed(fitted))

    labelled = model.transform(hashed(varied(5).union(sample.filter("held").select("label", "words"))))
    each = labelled.select("label", F.posexplode(licence_probabilities()).alias("family", "probability"))
    is_own = (F.col("label") == F.col("family")) | ((F.col("family") == OTHER) & (F.col("label") != ORDINARY))
    ordinary, own = (F.when(which, F.col("probability")) for which in (F.col("label") == ORDINARY, is_own))
    found = {r["family"]: r for r in each.groupBy("family").agg(F.max(ordinary).alias("ordinary"), F.min(own).alias("own")).collect()}  # one row per family
    return model, [max(LEAST_PROBABILITY, min(found[i]["ordinary"] or 0.0, found[i]["own"])) for i in range(len(FAMILIES) + 1)]


def licence_probabilities() -> Column:
    """Probability of each family, and last that of any licence, known or not."""
    each = vector_to_array("probability")
    return F.concat(F.slice(each, 1, len(FAMILIES)), F.array(1 - F.get(each, F.lit(int(ORDINARY)))))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (families, sorted) and ``notices``.

    A notice has its ``line`` (from 1), ``family``, ``probability`` and ``shared``, the share of word pairs that it has in
    common with the closest template. Licences of no known family have the family ``unknown``, the probability that the line
    is a notice, and no share. Documents without a notice, with a null text or an empty one have empty arrays.
    Rows that repeat an id, and those without one, give one row with the notices of all. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line", "text"))
    model, least = train(lines)

    own = ngrams(F.col("words"), 2)
    judged = model.transform(hashed(lines.select("doc_id", "line", "text", words(F.coalesce("text", F.lit(""))).alias("words")))).select(
        "doc_id", "line", "words", licence_probabilities().alias("each")
    )
    judged = judged.withColumns({"family": F.array_position("each", F.array_max(F.slice("each", 1, len(FAMILIES)))).cast("int") - 1, "any": F.get("each", F.lit(len(FAMILIES)))})
    judged = judged.withColumn("probability", F.get("each", "family"))
    likely = F.col("probability") >= F.get(F.array(*map(F.lit, least)), "family")
    closest = F.when(likely, let(own, lambda pairs: F.array_max(F.transform(F.get(templates(), "family"), lambda t: shared(pairs, t)))))

    def notice(family: Column, probability: str, shared: Column) -> Column:
        return F.struct((F.col("line") + 1).alias("line"), family.alias("family"), F.col(probability).alias("probability"), shared.alias("shared"))

    known = notice(F.get(F.array(*map(F.lit, FAMILIES)), "family"), "probability", F.col("shared"))
    unknown = notice(F.lit(UNKNOWN), "any", F.lit(None).cast("double"))
    either = F.when(F.col("shared") >= LEAST_SHARED, known).when((F.col("any") >= least[-1]) & (F.size("words") > 0), unknown)
    confirmed = judged.withColumn("shared", closest).select("doc_id", either.alias("notice"))
    found = confirmed.groupBy("doc_id").agg(F.sort_array(F.collect_set("notice")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licenses"), "notices")
