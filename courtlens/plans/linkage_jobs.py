"""Biography jobs: name keys, directory pages, registry and knowledge base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens import rules
from courtlens.functions.names import with_name_keys
from courtlens.functions.pages import extract_bio_facts, extract_dataset_links, extract_directory_entries
from courtlens.operators import linkage as LK
from courtlens.operators.identities import name_crosswalk
from courtlens.plans.feed_jobs import case_scorecards
from courtlens.sources.snapshots import registry, stored_judges
from courtlens.sources.tables import read_table


def _judges(spark, root):
    return stored_judges(read_table(spark, root, "snapshot_uploads"))


def name_keys(spark, root):
    names = _judges(spark, root).where(F.col("name").isNotNull()).select("name").distinct()
    return with_name_keys(names, "name").select("name", "dir_key", "reg_last", "reg_first", "lookup_name")


def directory_entries(spark, root):
    return extract_directory_entries(read_table(spark, root, "court_pages")).select("name", "page_id", "bio")


def bio_facts(spark, root):
    return extract_bio_facts(extract_directory_entries(read_table(spark, root, "court_pages"))) \
        .select("name", "education", "appointed_by", "date_start")


def dataset_links(spark, root):
    return extract_dataset_links(read_table(spark, root, "court_pages"))


def directory_bio_link(spark, root):
    entries = extract_directory_entries(read_table(spark, root, "court_pages"))
    return LK.directory_bio_link(_judges(spark, root), entries).select(
        "slug", "pos", "name", "matched", "appointed_by", "date_start", "bio", "education")


def people_registry_link(spark, root):
    judges = _judges(spark, root)
    link = LK.people_registry_link(judges, read_table(spark, root, "people_registry"), registry(spark))
    return (judges.select("slug", "pos").join(link, ["slug", "pos"], "left")
            .select("slug", "pos", "registry_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                    "gender", "born", "birthplace", "has_photo"))


def collapse_bindings(spark, root):
    return LK.collapse_bindings(read_table(spark, root, "kb_bindings"))


def knowledge_base_link(spark, root):
    collapsed = LK.collapse_bindings(read_table(spark, root, "kb_bindings"))
    return LK.knowledge_base_link(_judges(spark, root), collapsed).select("slug", "pos", "born", "birthplace",
                                                                          "changed")


def opinion_mention_counts(spark, root):
    return LK.opinion_mention_counts(_judges(spark, root), read_table(spark, root, "opinions"))


def opinion_roster_scorecard(spark, root):
    return LK.opinion_roster_scorecard(read_table(spark, root, "people_registry"), read_table(spark, root, "opinions"))


def roster_from_people(spark, root, term: str = "California"):
    return LK.roster_from_people(read_table(spark, root, "people_registry"), term).select(
        "id", "name", "political_affiliation", "education", "total_cases")


def judge_details(spark, root):
    judges = _judges(spark, root)
    keys = judges.select("slug", "id")
    return LK.judge_details(judges, keys, read_table(spark, root, "people_registry"), registry(spark))


def enrichment_coverage(spark, root):
    judges = _judges(spark, root)
    entries = extract_directory_entries(read_table(spark, root, "court_pages"))
    dir_linked = LK.directory_bio_link(judges, entries)
    kb_linked = LK.knowledge_base_link(judges, LK.collapse_bindings(read_table(spark, root, "kb_bindings")))
    return LK.enrichment_coverage(judges, entries, dir_linked, kb_linked)


def enrich_biographies(judges: DataFrame, people: DataFrame, pages: DataFrame, bindings: DataFrame,
                       reg: DataFrame) -> DataFrame:
    """Registry, then directory pages, then knowledge base; a filled field is never overwritten."""
    step1 = LK.link_people_registry(judges, people, reg)
    step2 = LK.directory_bio_link(step1, extract_directory_entries(pages))
    step3 = LK.knowledge_base_link(step2.drop("matched"), LK.collapse_bindings(bindings))
    return step3.withColumnRenamed("changed", "kb_changed")


def judge_biography_page(spark, root):
    """The biography shown on a city page for every stored judge."""
    return LK.biography_page(biography_enrichment(spark, root))


def biography_enrichment(spark, root):
    out = enrich_biographies(_judges(spark, root), read_table(spark, root, "people_registry"),
                             read_table(spark, root, "court_pages"), read_table(spark, root, "kb_bindings"),
                             registry(spark))
    return out.select("slug", "pos", "name", "registry_id", "gender", "born", "birthplace", "has_photo",
                      "political_affiliation", "education", "appointed_by", "date_start", "bio", "kb_changed")


def fallback_roster(spark, root):
    """Per registered city: its case judges, else the registry roster for its state."""
    cases = case_scorecards(spark, root).select("slug")
    stored = _judges(spark, root).select("slug")
    case_slugs = cases.select("slug").distinct()
    others = stored.join(case_slugs, "slug", "left_anti")
    case_counts = cases.unionByName(others).groupBy("slug").agg(F.count(F.lit(1)).alias("judge_count"))
    roster = LK.rosters(read_table(spark, root, "people_registry"), rules.ROSTER_TERMS)
    roster_counts = roster.groupBy("slug").agg(F.count(F.lit(1)).alias("roster_count"))
    reg = registry(spark).select("slug")
    j = reg.join(case_counts, "slug", "left").join(roster_counts, "slug", "left")
    has_cases = F.coalesce(F.col("judge_count"), F.lit(0)) > 0
    return j.select("slug", F.when(has_cases, "cases").otherwise("roster").alias("source"),
                    F.when(has_cases, F.col("judge_count"))
                    .otherwise(F.coalesce("roster_count", F.lit(0))).cast("long").alias("judge_count"))


#: Cities of the disposition feeds.
FEED_CITIES = {"sf_da": "san-francisco", "cook": "chicago", "fulton": "atlanta", "harris": "texas"}


def judge_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every spelling of a judge's name in the court sources and the uploaded snapshots."""

    def names(table: str, slug: Column, name: str) -> DataFrame:
        return read_table(spark, root, table).select(slug.alias("slug"), F.col(name).alias("name"))

    city = F.create_map(*(F.lit(x) for pair in FEED_CITIES.items() for x in pair))
    uploaded = read_table(spark, root, "snapshot_uploads").select("slug", F.explode("judges.name").alias("name"))
    return name_crosswalk(
        names("hearing_calendar", F.lit("san-francisco"), "assigned_judge_canonical_name")
        .unionByName(names("judicial_assignments", F.lit("san-francisco"), "judge_canonical_name"))
        .unionByName(names("arraignments", F.lit("new-york"), "judge_name"))
        .unionByName(names("disposition_records", city[F.col("feed")], "judge").where(F.col("slug").isNotNull()))
        .unionByName(names("judge_outcome_feed", F.lit("miami"), "name"))
        .unionByName(uploaded)
    )
