"""Spellings of judges' names, made up for the test."""

from courtlens.operators.identities import name_crosswalk


def test_spellings_of_one_judge_meet(spark):
    people = {
        "ana ruiz b": ["Ana B. Ruiz", "RUIZ, ANA B", " Judge  Ana Ruiz", "Ana Ruiz", "Aná Ruíz"],
        "jo lee": ["Jo Lee"], "jo lee a": ["Lee, Jo A"], "jo lee c": ["Jo C. Lee", "judge Jo C D Lee"],
        "a obrien": ["A O'Brien"], "sam jr roe": ["Roe, Sam, Jr."],
    }
    names = [("x", n) for spellings in people.values() for n in spellings]
    nobody = [None, "", " . ", "UNKNOWN judge", " Unassigned", "Family Court 3", "Non-Complex", "Judge, Visiting"]
    rows = [*names, *names, *(("x", n) for n in nobody), ("y", "Jo Lee"), ("y", "Jo A Lee")]
    got = {(r.slug, r.name): (r.person, r.spellings) for r in name_crosswalk(spark.createDataFrame(rows, "slug string, name string")).collect()}
    want = {("x", n): (person, len(spellings)) for person, spellings in people.items() for n in spellings}
    assert got == want | {("y", "Jo Lee"): ("jo lee a", 2), ("y", "Jo A Lee"): ("jo lee a", 2)}


def test_no_names(spark):
    assert name_crosswalk(spark.createDataFrame([], "slug string, name string")).count() == 0
