"""Which spellings of a judge's name in the court sources mean the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtlens.functions.strings import strip_ws

#: Starts of texts that stand where a judge's name should, but name none.
NO_PERSON = r"(?i)^(?:unknown|unassigned|family|complex|non-complex|judge,)"


@F.pandas_udf(T.StringType())
def decomposed(names: pd.Series) -> pd.Series:
    """Letters apart from their accents; Spark has no expression for it."""
    return names.map(lambda name: unicodedata.normalize("NFD", name), na_action="ignore")


def name_words(name: Column) -> Column:
    """Lower-case words of a name, given name first, without title, accents and punctuation."""
    plain = F.regexp_replace(strip_ws(name), r"(?i)^judge ", "")
    comma = F.instr(plain, ",")
    ordered = F.when(comma > 0, F.concat(F.substring(plain, comma + 1, F.length(plain)), F.lit(" "), F.substring(plain, F.lit(1), comma - 1))).otherwise(plain)
    return F.array_remove(F.split(F.regexp_replace(F.lower(decomposed(ordered)), r"[^\p{L}\s]", ""), r"\s+"), "")


def name_crosswalk(names: DataFrame) -> DataFrame:
    """Give each ``name`` of each ``slug`` its ``person``, and the number of ``spellings`` that the person has there.

    A person is a name without its middle initials but the first. Names without an initial take the one that all other
    names with the same words have; where those differ, they stay a person of their own. Texts that name nobody are left
    out. Names become distinct first, so the busiest judge weighs no more than any other.
    """
    named = names.select("slug", "name").where(F.col("name").rlike(r"\p{L}") & ~strip_ws(F.col("name")).rlike(NO_PERSON)).distinct()
    words = named.withColumn("words", name_words(F.col("name")))
    parts = words.select(
        "slug", "name",
        F.get(F.filter("words", lambda w, i: (i > 0) & (F.length(w) == 1)), F.lit(0)).alias("initial"),
        F.array_join(F.filter("words", lambda w, i: (i == 0) | (F.length(w) > 1)), " ").alias("base"),
    )
    alike = Window.partitionBy("slug", "base")
    only = F.when(F.min("initial").over(alike) == F.max("initial").over(alike), F.min("initial").over(alike))
    people = parts.select("slug", "name", F.concat_ws(" ", "base", F.coalesce("initial", only)).alias("person"))
    return people.withColumn("spellings", F.count("*").over(Window.partitionBy("slug", "person")))


#: The same over the tables that ``judge_name_crosswalk`` reads.
NAME_CROSSWALK_SQL = r"""
WITH feeds(feed, slug) AS (VALUES ('sf_da', 'san-francisco'), ('cook', 'chicago'), ('fulton', 'atlanta'), ('harris', 'texas')),
names AS (
    SELECT 'san-francisco' AS slug, assigned_judge_canonical_name AS name FROM hearing_calendar
    UNION SELECT 'san-francisco', judge_canonical_name FROM judicial_assignments
    UNION SELECT 'new-york', judge_name FROM arraignments
    UNION SELECT slug, judge FROM disposition_records JOIN feeds USING (feed)
    UNION SELECT 'miami', name FROM judge_outcome_feed
    UNION SELECT slug, unnest(judges).name FROM snapshot_uploads
),
plain AS (
    SELECT slug, name, regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '^judge ', '', 'i') AS plain FROM names
    WHERE regexp_matches(name, '\p{L}') AND NOT regexp_matches(name, '^\s*(unknown|unassigned|family|complex|non-complex|judge,)', 'i')
),
worded AS (
    SELECT slug, name, list_filter(regexp_split_to_array(regexp_replace(lower(strip_accents(
        CASE WHEN instr(plain, ',') > 0 THEN substr(plain, instr(plain, ',') + 1) || ' ' || substr(plain, 1, instr(plain, ',') - 1) ELSE plain END
    )), '[^\p{L}\s]', '', 'g'), '\s+'), lambda w: w <> '') AS words FROM plain
),
parts AS (
    SELECT slug, name, list_filter(words[2:], lambda w: length(w) = 1)[1] AS initial,
        array_to_string(words[:1] || list_filter(words[2:], lambda w: length(w) > 1), ' ') AS base FROM worded
),
known AS (SELECT slug, base, min(initial) AS initial FROM parts GROUP BY ALL HAVING count(DISTINCT initial) = 1),
people AS (
    SELECT slug, name, concat_ws(' ', base, coalesce(parts.initial, known.initial)) AS person FROM parts LEFT JOIN known USING (slug, base)
)
SELECT slug, name, person, count(*) OVER (PARTITION BY slug, person) AS spellings FROM people
"""
