"""Biography linkage: rosters, registry and directory matches, opinion mentions.

Judges form the small side of every join here (one row per stored judge),
while people, pages, bindings and opinions can be large.  Joins are
equi-joins on derived keys. Adaptive execution broadcasts the small side when
its measured size allows, and otherwise splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.functions.names import with_name_keys
from courtlens.functions.pages import extract_bio_facts
from courtlens.functions.strings import attach_scalar, empty_to_null, is_empty_value, strip_ws


def person_name(prefix: str = "") -> Column:
    """Non-empty first, middle, last and suffix joined by single spaces."""
    parts = [empty_to_null(F.col(prefix + c)) for c in ("name_first", "name_middle", "name_last", "name_suffix")]
    return F.concat_ws(" ", *parts)


def has_judicial_post(term: str | None = None) -> Column:
    """The person holds a 'jud' position, at a court whose name contains
    ``term`` (any case) when one is given."""
    def pred(p):
        cond = p.getField("position_type") == "jud"
        if term is not None:
            cond = cond & F.lower(p.getField("court_full_name")).contains(term.lower())
        return F.coalesce(cond, F.lit(False))
    return F.exists(F.coalesce(F.col("positions"), F.array()), pred)


def roster_from_people(people: DataFrame, term: str) -> DataFrame:
    """Zero-count roster of people with a judicial post at a court matching ``term``."""
    return people.where(has_judicial_post(term)).select(
        "id", person_name().alias("name"),
        F.when(F.size("political_affiliations") > 0, F.lit("On Record")).alias("political_affiliation"),
        F.when(F.size("educations") > 0,
               F.concat(F.size("educations").cast("string"), F.lit(" record(s)"))).alias("education"),
        F.lit(0).cast("long").alias("total_cases"), F.lit(0).cast("long").alias("fta_count"),
        F.lit(0).cast("long").alias("rearrest_count"), F.lit(0).cast("long").alias("revocation_count"))


def rosters(people: DataFrame, city_terms: dict[str, str]) -> DataFrame:
    """``slug``, ``id`` and ``name`` of the people on each city's roster, in one pass over the registry.

    A person with posts at courts of several cities is on all their rosters.
    """
    cities = F.array(*(F.when(has_judicial_post(term), F.lit(slug)) for slug, term in city_terms.items()))
    return people.select(F.explode(F.filter(cities, lambda slug: slug.isNotNull())).alias("slug"), "id", person_name().alias("name"))


# --- opinion mentions -------------------------------------------------------

# A token is a maximal run of word characters with the non-word run after it.
_TOKEN = r"[a-z0-9_]+[^a-z0-9_]*"
_WORD = r"^[a-z0-9_]+"


def _normal(c: Column) -> Column:
    """Lower case with every white-space run as one space."""
    return F.lower(F.regexp_replace(c, r"\s+", " "))


def word_pairs(texts: DataFrame, id_cols: list[str], text_col: str) -> DataFrame:
    """One row per word of each text with the word after it.

    ``idx`` is the word's position and ``size`` the number of words; ``sep`` follows the word, and ``next`` and
    ``next_sep`` are those of the following word (null at the end).
    """
    tokens = texts.select(*id_cols, F.regexp_extract_all(_normal(F.col(text_col)), F.lit(_TOKEN), 0).alias("tokens"))
    paired = F.transform("tokens", lambda t, i: F.struct(t.alias("token"), F.get("tokens", i + 1).alias("after")))
    rows = tokens.select(*id_cols, F.size("tokens").alias("size"), F.posexplode(paired).alias("idx", "pair"))
    word, sep = (lambda c: F.regexp_extract(c, _WORD, 0)), (lambda c: F.regexp_replace(c, _WORD, ""))
    return rows.select(*id_cols, "size", "idx", word("pair.token").alias("word"), sep("pair.token").alias("sep"),
                       word("pair.after").alias("next"), sep("pair.after").alias("next_sep"))


def mention_counts(names: DataFrame, opinions: DataFrame, key_cols: list[str], phrase_col: str) -> DataFrame:
    """Distinct opinions mentioning each name as a phrase.

    Case and white-space runs are ignored and matches fall on word boundaries: the name's words must follow each other
    in the text with the same separators between them, and a separator ending the name (the dot of 'Jr.') must begin the
    text's separator after its last word.

    Texts and names meet on pairs of neighbouring words, so an initial or a common first name alone matches nothing. A
    name of k words occurs where its k - 1 pairs line up from one position; a name of one word is matched by that word.
    Returns key_cols + opinion_count.
    """
    keyed = names.select(*key_cols, strip_ws(F.col(phrase_col)).alias("phrase")).dropDuplicates(key_cols)
    parts = word_pairs(keyed, key_cols, "phrase")
    text = word_pairs(opinions, ["doc_id"], "text")

    ends = F.col("n.idx") == F.col("n.size") - 2
    pairs = parts.where("next is not null").alias("n").join(text.alias("t"), ["word", "next"])
    pairs = pairs.where((F.col("n.sep") == F.col("t.sep")) & (~ends | F.col("t.next_sep").startswith(F.col("n.next_sep"))))
    found = (pairs.groupBy("doc_id", *key_cols, (F.col("t.idx") - F.col("n.idx")).alias("start"))
             .agg(F.count(F.lit(1)).alias("matched"), F.first("n.size").alias("size"))
             .where(F.col("matched") == F.col("size") - 1).select("doc_id", *key_cols))
    single = (parts.where("size = 1").alias("n").join(text.alias("t"), "word")
              .where(F.col("t.sep").startswith(F.col("n.sep"))).select("doc_id", *key_cols))
    counted = found.union(single).distinct().groupBy(*key_cols).agg(F.count(F.lit(1)).alias("opinion_count"))
    return (keyed.select(*key_cols).join(counted, key_cols, "left")
            .select(*key_cols, F.coalesce("opinion_count", F.lit(0)).cast("long").alias("opinion_count")))


def opinion_roster_scorecard(people: DataFrame, opinions: DataFrame,
                             city_terms: dict[str, str] = rules.OPINION_CITY_TERMS) -> DataFrame:
    """Registry rosters of the opinion-only cities, scored by opinion mentions."""
    roster = rosters(people, city_terms)
    counts = mention_counts(roster, opinions, ["slug", "id"], "name")
    z = F.lit(0).cast("long")
    return (roster.join(counts, ["slug", "id"], "left")
            .select("slug", "id", "name", F.coalesce("opinion_count", z).alias("opinion_count"),
                    F.when(F.col("opinion_count") > 0, F.col("opinion_count")).otherwise(z).alias("total_cases"),
                    z.alias("fta_count"), z.alias("rearrest_count"), z.alias("revocation_count")))


def opinion_mention_counts(judges: DataFrame, opinions: DataFrame,
                           slugs=tuple(rules.OPINION_CITY_TERMS)) -> DataFrame:
    """Stored judges of opinion cities with opinion_count; a positive count replaces total_cases."""
    j = with_name_keys(judges.where(F.col("slug").isin(list(slugs))), "name")
    counts = mention_counts(j.where(F.col("lookup_name").isNotNull()), opinions, ["slug", "pos"], "lookup_name")
    return (j.join(counts, ["slug", "pos"], "left")
            .select("slug", "pos", "name", F.coalesce("opinion_count", F.lit(0)).cast("long").alias("opinion_count"),
                    F.when(F.col("opinion_count") > 0, F.col("opinion_count")).otherwise(F.col("total_cases"))
                    .alias("total_cases")))


# --- people registry ----------------------------------------------------------

def people_registry_link(judges: DataFrame, people: DataFrame, registry: DataFrame) -> DataFrame:
    """Best registry person per judge: same surname, first name starting with
    the judge's given name in any case, a judicial post; a court in the judge's state
    first (tier 1), then lowest id.  Also counts all candidates.

    Returns slug, pos, registry_id, candidates and the person fields.
    """
    j = (with_name_keys(judges, "name")
         .join(F.broadcast(registry.select("slug", "state_name")), "slug", "left")
         .where(F.col("reg_last").isNotNull())
         .select("slug", "pos", "reg_last", "reg_first", "state_name"))
    p = people.where(has_judicial_post()).select(
        "id", "name_first", "name_last", "gender", "date_dob", "dob_city", "dob_state", "has_photo",
        "political_affiliations", "educations",
        F.filter("positions", lambda x: F.coalesce(x.getField("position_type") == "jud", F.lit(False)))
        .alias("jud"))
    cand = (j.join(p, F.col("reg_last") == F.col("name_last"), "inner")
            .where(F.lower("name_first").startswith(F.lower("reg_first")))
            .withColumn("tier", F.when(F.exists("jud", lambda x: F.coalesce(
                x.getField("court_full_name").contains(F.col("state_name")), F.lit(False))), 1).otherwise(2)))
    best = (cand.groupBy("slug", "pos")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.min_by(F.struct("id", "gender", "date_dob", "dob_city", "dob_state", "has_photo",
                                   "political_affiliations", "educations"),
                          F.struct("tier", "id")).alias("b")))
    birthplace = F.concat_ws(", ", empty_to_null(F.col("b.dob_city")), empty_to_null(F.col("b.dob_state")))
    return best.select(
        "slug", "pos", F.col("b.id").alias("registry_id"), "candidates",
        F.when(F.col("b.gender") == "m", "Male").when(F.col("b.gender") == "f", "Female").alias("gender"),
        empty_to_null(F.col("b.date_dob")).alias("born"),
        F.when(birthplace != "", birthplace).alias("birthplace"),
        F.col("b.has_photo").alias("has_photo"),
        empty_to_null(F.get(F.col("b.political_affiliations"), 0)).alias("political_affiliation"),
        F.when(F.size("b.educations") > 0, F.col("b.educations")).alias("registry_education"))


def link_people_registry(judges: DataFrame, people: DataFrame, registry: DataFrame) -> DataFrame:
    """Judges with registry fields filled where empty; row count unchanged."""
    link = people_registry_link(judges, people, registry)
    j = judges.join(link, ["slug", "pos"], "left")
    return fill_empty(j, {"registry_id": "registry_id", "gender": "gender", "born": "born",
                          "birthplace": "birthplace", "has_photo": "has_photo",
                          "political_affiliation": "political_affiliation"},
                      arrays={"education": "registry_education"})


def fill_empty(df: DataFrame, fields: dict[str, str], arrays: dict[str, str] | None = None) -> DataFrame:
    """Set each target column from its source column only where the target is empty."""
    out = df
    for target, source in fields.items():
        if target in out.columns and target != source:
            out = out.withColumn(target, F.when(is_empty_value(F.col(target)), F.col(source))
                                 .otherwise(F.col(target)))
        elif target not in out.columns:
            out = out.withColumn(target, F.col(source))
    for target, source in (arrays or {}).items():
        if target in out.columns:
            out = out.withColumn(target, F.when(is_empty_value(F.col(target), True), F.col(source))
                                 .otherwise(F.col(target)))
        else:
            out = out.withColumn(target, F.col(source))
    drop = [s for s in list(fields.values()) + list((arrays or {}).values())
            if s not in fields and s not in (arrays or {})]
    return out.drop(*drop)


def judge_details(judges: DataFrame, keys: DataFrame, people: DataFrame, registry: DataFrame) -> DataFrame:
    """Judges matching (slug, id) keys with their linked person and judicial post count."""
    hit = judges.join(keys.select("slug", "id").distinct(), ["slug", "id"], "left_semi")
    link = people_registry_link(hit, people, registry).select("slug", "pos", "registry_id")
    persons = people.select(F.col("id").alias("registry_id"), person_name().alias("person_name"),
                            F.size(F.filter(F.coalesce("positions", F.array()),
                                            lambda x: F.coalesce(x.getField("position_type") == "jud",
                                                                 F.lit(False)))).cast("long")
                            .alias("judicial_positions"))
    return (hit.join(link, ["slug", "pos"], "left").join(persons, "registry_id", "left")
            .select("slug", "pos", "id", "name", F.col("registry_id").alias("person_id"), "person_name",
                    "judicial_positions"))


# --- directory pages ------------------------------------------------------------

def directory_bio_link(judges: DataFrame, entries: DataFrame, bio_chars: int = 1000) -> DataFrame:
    """Fill empty education, appointed_by, date_start and bio from the
    directory entry with the same (surname letters, first initial) key.

    Entries sharing a key resolve to the one with the largest (page_id, pos).
    Returns the judges with ``matched`` and the four fields.
    """
    facts = extract_bio_facts(with_name_keys(entries, "name")).where(F.col("dir_key").isNotNull())
    best = (facts.groupBy("dir_key")
            .agg(F.max_by(F.struct("bio", "education", "appointed_by", "date_start"),
                          F.struct("page_id", "pos")).alias("e")))
    j = with_name_keys(judges, "name").drop("reg_last", "reg_first", "lookup_name")
    for c, t in (("appointed_by", "string"), ("date_start", "string"), ("bio", "string")):
        if c not in j.columns:
            j = j.withColumn(c, F.lit(None).cast(t))
    m = j.join(best, "dir_key", "left").withColumn("matched", F.col("e").isNotNull())

    def fill(target, value, is_array=False):
        return F.when(F.col("matched") & is_empty_value(F.col(target), is_array), value).otherwise(F.col(target))
    return (m.withColumn("education", fill("education", F.col("e.education"), True))
            .withColumn("appointed_by", fill("appointed_by", F.col("e.appointed_by")))
            .withColumn("date_start", fill("date_start", F.col("e.date_start")))
            .withColumn("bio", fill("bio", F.substring(F.col("e.bio"), 1, bio_chars)))
            .drop("e", "dir_key"))


# --- knowledge base ---------------------------------------------------------------

def collapse_bindings(bindings: DataFrame, occupations: list[str] = rules.JUDICIAL_OCCUPATIONS) -> DataFrame:
    """One record per name among judicial entities: the first non-empty birth
    date (10 characters), birthplace and education in seq order, each
    chosen independently."""
    b = bindings.where(F.col("occupation").isin(occupations))

    def first(c):
        v = empty_to_null(c)
        return F.min_by(v, F.when(v.isNotNull(), F.col("seq")))
    return b.groupBy("name").agg(first(F.substring("dob", 1, 10)).alias("born"),
                                 first(F.col("birthplaceLabel")).alias("birthplace"),
                                 first(F.col("educationLabel")).alias("education"))


def knowledge_base_link(judges: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Fill born, birthplace and education of judges with neither bio nor
    birth date, by exact lookup-name match; ``changed`` marks filled rows."""
    j = with_name_keys(judges, "name").drop("dir_key", "reg_last", "reg_first")
    for c in ("bio", "born", "birthplace"):
        if c not in j.columns:
            j = j.withColumn(c, F.lit(None).cast("string"))
    if "education" not in j.columns:
        j = j.withColumn("education", F.lit(None).cast("array<string>"))
    kb = collapsed.select(F.col("name").alias("lookup_name"), F.col("born").alias("kb_born"),
                          F.col("birthplace").alias("kb_birthplace"), F.col("education").alias("kb_education"))
    eligible = is_empty_value(F.col("bio")) & is_empty_value(F.col("born"))
    m = j.join(kb, "lookup_name", "left")
    fb = eligible & is_empty_value(F.col("born")) & F.col("kb_born").isNotNull()
    fp = eligible & is_empty_value(F.col("birthplace")) & F.col("kb_birthplace").isNotNull()
    fe = eligible & is_empty_value(F.col("education"), True) & F.col("kb_education").isNotNull()
    # All at once: a birth date filled here must not keep the other fields empty.
    return (m.withColumns({"changed": F.coalesce(fb | fp | fe, F.lit(False)),
                           "born": F.when(fb, F.col("kb_born")).otherwise(F.col("born")),
                           "birthplace": F.when(fp, F.col("kb_birthplace")).otherwise(F.col("birthplace")),
                           "education": F.when(fe, F.array(F.col("kb_education"))).otherwise(F.col("education"))})
            .drop("kb_born", "kb_birthplace", "kb_education", "lookup_name"))


def biography_page(enriched: DataFrame, excerpt_chars: int = 400) -> DataFrame:
    """Birth year, time on the bench and a biography excerpt of judges with ``born``, ``date_start`` and ``bio``."""
    start = F.col("date_start")
    opening = r"(?i)^(?:appointed|elected|joined)\b\s*(?:(?:on|in)\b)?"
    bench = F.when(start.rlike(opening), F.trim(F.regexp_replace(start, opening, ""))).otherwise(start)
    excerpt = F.concat(F.substring("bio", 1, excerpt_chars), F.when(F.length("bio") > excerpt_chars, "…").otherwise(""))
    return enriched.select("slug", "pos", "name", F.when(F.col("born").rlike("^[0-9]{4}"), F.substring("born", 1, 4)).alias("birth_year"),
                           empty_to_null(bench).alias("bench_date"), empty_to_null(excerpt).alias("bio_excerpt"))


def enrichment_coverage(judges: DataFrame, entries: DataFrame, dir_linked: DataFrame,
                        kb_linked: DataFrame) -> DataFrame:
    """Judges, bios found, directory matches, knowledge-base changes, their
    sum and the sum as a rounded percentage of judges (NULL without judges)."""
    a = judges.agg(F.count(F.lit(1)).alias("judges"))
    b = entries.agg(F.count_distinct("name").alias("bios_found"))
    c = dir_linked.agg(F.count_if("matched").alias("directory_matches"))
    d = kb_linked.agg(F.count_if("changed").alias("kb_changes"))
    one = attach_scalar(attach_scalar(attach_scalar(a, b), c), d)
    enriched = F.col("directory_matches") + F.col("kb_changes")
    return one.select("judges", "bios_found", "directory_matches", "kb_changes", enriched.alias("enriched"),
                      F.when(F.col("judges") > 0,
                             F.floor(F.lit(100.0) * enriched / F.col("judges") + F.lit(0.5)).cast("long"))
                      .alias("pct"))


# DuckDB statements of what the registry and knowledge-base jobs return.
COLLAPSE_BINDINGS_SQL = """
SELECT name,
       arg_min(left(dob, 10), seq) FILTER (WHERE nullif(left(dob, 10), '') IS NOT NULL) AS born,
       arg_min(birthplaceLabel, seq) FILTER (WHERE nullif(birthplaceLabel, '') IS NOT NULL) AS birthplace,
       arg_min(educationLabel, seq) FILTER (WHERE nullif(educationLabel, '') IS NOT NULL) AS education
FROM kb_bindings WHERE occupation IN ('Q16533', 'Q185351') GROUP BY name
"""

ROSTER_FROM_PEOPLE_SQL = """
SELECT id,
       concat_ws(' ', nullif(name_first, ''), nullif(name_middle, ''), nullif(name_last, ''),
                 nullif(name_suffix, '')) AS name,
       CASE WHEN len(political_affiliations) > 0 THEN 'On Record' END AS political_affiliation,
       CASE WHEN len(educations) > 0 THEN CAST(len(educations) AS VARCHAR) || ' record(s)' END AS education,
       CAST(0 AS BIGINT) AS total_cases
FROM people_registry
WHERE len(list_filter(positions, lambda p: p.position_type = 'jud'
                                  AND contains(lower(p.court_full_name), 'california'))) > 0
"""
