"""Biography linkage on made-up people: ties, nulls, and fields that are filled already."""

from courtlens.operators import linkage as L
from courtlens.sources.snapshots import registry

JUDGES = "slug string, pos int, id string, name string, education array<string>, bio string, born string"
PEOPLE = ("id long, name_first string, name_middle string, name_last string, name_suffix string, gender string, date_dob string, dob_city string, "
          "dob_state string, has_photo boolean, political_affiliations array<string>, educations array<string>, "
          "positions array<struct<position_type: string, court_full_name: string>>")


def judges(spark, *names, education=None, bio=None, born=None, slug="seattle"):
    return spark.createDataFrame([(slug, i, f"j{i % 2}", n, education, bio, born) for i, n in enumerate(names)], JUDGES)


def person(i, first, last, court="Superior Court of Washington", post="jud", gender="f", affiliations=(), city="", state="WA"):
    posts = [(post, court), ("pra", None), ("jud", None)] if post else []
    return (i, first, None, last, "", gender, "", city, state, False, list(affiliations), [], posts)


def test_registry_prefers_the_state_then_the_lowest_id(spark):
    people = spark.createDataFrame([
        person(9, "Annabel", "Lee"), person(7, "Ann", "Lee", gender="x", affiliations=["", "d"]), person(3, "Ann", "Lee", "Court of Ohio"),
        person(1, "Ann", "Lee", post=None), person(2, "Joan", "Lee"), person(5, "Bo", "Ray", "Court of Ohio", gender="m", city="Troy", state=""),
    ], PEOPLE)
    js = judges(spark, "Judge Ann Lee", "Ray, Bo", "Solo", None)
    got = {r.pos: (r.registry_id, r.candidates, r.gender, r.born, r.birthplace, r.political_affiliation) for r in L.people_registry_link(js, people, registry(spark)).collect()}
    assert got == {0: (7, 3, None, None, "WA", None), 1: (5, 1, "Male", None, "Troy", None)}
    linked = L.link_people_registry(js, people, registry(spark)).collect()
    assert sorted((r.pos, r.registry_id) for r in linked if r.registry_id) == [(0, 7), (1, 5)] and len(linked) == 4
    keys = spark.createDataFrame([("seattle", "j0"), ("seattle", "j0"), ("miami", "j1")], "slug string, id string")
    details = {r.pos: (r.person_id, r.person_name, r.judicial_positions) for r in L.judge_details(js, keys, people, registry(spark)).collect()}
    assert details == {0: (7, "Ann Lee", 2), 2: (None, None, None)}


def test_directory_fills_only_empty_fields(spark):
    entries = spark.createDataFrame([("Ann Lee", 1, 5, "old"), ("Amy Lee", 2, 0, "x" * 1200), ("Bo Ray", 1, 1, "appointed by Mayor Al Foe Poe")],
                                    "name string, page_id long, pos int, bio string")
    got = {r.pos: r for r in L.directory_bio_link(judges(spark, "Judge A. Lee", "Bo Ray", "Cy Fox", None, bio=""), entries).collect()}
    assert [got[i].matched for i in range(4)] == [True, True, False, False]
    assert got[0].bio == "x" * 1000 and got[1].appointed_by == "Mayor Al Foe Poe" and got[2].bio == ""
    kept = L.directory_bio_link(judges(spark, "Ann Lee", education=["here"], bio="own"), entries).first()
    assert (kept.matched, kept.bio, kept.education) == (True, "own", ["here"])


def test_knowledge_base_fills_judges_without_biography(spark):
    bindings = spark.createDataFrame([
        (3, "e1", "Ann Lee", "Q16533", "1950-02-03T00:00:00Z", "", None), (1, "e1", "Ann Lee", "Q16533", "", "Troy", None),
        (2, "e2", "Ann Lee", "Q185351", "1960-01-01T00:00:00Z", "Rome", "Yale"), (0, "e3", "Ann Lee", "Q1", "1900-01-01T00:00:00Z", "Oslo", "X"),
        (4, "e4", "Bo Ray", "Q16533", None, None, ""), (5, "e5", "Cy Fox", "Q1", "1900", None, None),
    ], "seq long, entity string, name string, occupation string, dob string, birthplaceLabel string, educationLabel string")
    collapsed = L.collapse_bindings(bindings)
    assert {r.name: (r.born, r.birthplace, r.education) for r in collapsed.collect()} == {"Ann Lee": ("1960-01-01", "Troy", "Yale"), "Bo Ray": (None, None, None)}
    got = {r.pos: (r.born, r.birthplace, r.education, r.changed) for r in L.knowledge_base_link(judges(spark, "Lee, Ann", "Bo Ray", "Cy Fox"), collapsed).collect()}
    assert got == {0: ("1960-01-01", "Troy", ["Yale"], True), 1: (None, None, None, False), 2: (None, None, None, False)}
    assert L.knowledge_base_link(judges(spark, "Ann Lee", bio="own"), collapsed).first().changed is False


def test_coverage_adds_up_what_each_source_filled(spark):
    js = judges(spark, "Ann Lee", "Bo Ray", "Cy Fox")
    entries = spark.createDataFrame([("Ann Lee",), ("Ann Lee",), ("Di Roe",)], "name string")
    matched, changed = spark.createDataFrame([(True,), (False,)], "matched boolean"), spark.createDataFrame([(True,), (False,)], "changed boolean")
    assert tuple(L.enrichment_coverage(js, entries, matched, changed).first()) == (3, 2, 1, 1, 2, 67)
    assert L.enrichment_coverage(js.limit(0), entries, matched.limit(0), changed.limit(0)).first().pct is None


def test_a_person_is_on_the_roster_of_every_city_with_a_post(spark):
    both = (1, "Ann", "", "Lee", None, None, None, None, None, None, ["d"], ["a", "b"], [("jud", "Court of WASHINGTON"), ("jud", "Ohio Court")])
    people = spark.createDataFrame([both, person(2, "Bo", "Ray", post=None), person(3, "Cy", "Fox", "Ohio", post="pra"), person(4, "", "Roe")], PEOPLE)
    got = sorted(tuple(r) for r in L.rosters(people, {"seattle": "Washington", "cleveland": "ohio"}).collect())
    assert got == [("cleveland", 1, "Ann Lee"), ("seattle", 1, "Ann Lee"), ("seattle", 4, "Roe")]
    assert sorted((r.id, r.education, r.political_affiliation, r.total_cases) for r in L.roster_from_people(people, "Washington").collect()) == [
        (1, "2 record(s)", "On Record", 0), (4, None, None, 0)]
