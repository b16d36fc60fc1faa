import gzip
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from courtlens.functions.pages import extract_bio_facts, extract_dataset_links, extract_directory_entries
from courtlens.operators.linkage import mention_counts
from courtlens.operators.scorecards import verdict_scorecard
from courtlens.sources.extracts import (MissingColumnError, read_arraignment_extracts, read_json_feed,
                                        read_tsv_extract, verdict_rows)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_csv_extracts_with_drifting_headers(spark, scratch):
    # made-up arraignment rows
    a = ('﻿internal_case_id,JUDGE_NAME ,county_name,court_name,warrant_ordered_btw_arraign_and_dispo,'
         'rearrest,remanded_to_jail_at_arraign\r\n"1","Smith, ""Jo""","Kings","","Y","no","N"\r\n\r\n'
         '"2","Lee, Ann",,"Crim Ct","","",""')
    b = ('arraigning_judge,court_county,bench_warrant_ind,internal_case_id\n'
         'Kim,Queens,1,3\nKim,Bronx,0,4\n')
    with gzip.open(os.path.join(scratch, "a.csv.gz"), "wt", encoding="utf-8", newline="") as f:
        f.write(a)
    with open(os.path.join(scratch, "b.csv"), "w", encoding="utf-8") as f:
        f.write(b)
    got = _rows(read_arraignment_extracts(spark, scratch), "internal_case_id", "judge", "county", "court", "fta",
                "rearrest", "revocation")
    assert got == [("1", 'Smith, "Jo"', "Kings", "", "Y", "no", "N"), ("2", "Lee, Ann", "", "Crim Ct", "", "", ""),
                   ("3", "Kim", "Queens", "", "1", "", ""), ("4", "Kim", "Bronx", "", "0", "", "")]
    with open(os.path.join(scratch, "c.csv"), "w", encoding="utf-8") as f:
        f.write("internal_case_id,county\n5,Kings\n")
    with pytest.raises(MissingColumnError):
        read_arraignment_extracts(spark, scratch)


def test_tsv_headers_found_by_text(spark, scratch):
    path = os.path.join(scratch, "v.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Case ID\tPresiding Judge Name\tNotes\tFinal Disposition\n"
                'H1\t Ray \t"quoted\tNot Guilty\nH2\tRay\t\tDISMISSED\nH3\t\t\tGuilty\nH4\tRay\t\t\n')
    got = _rows(verdict_scorecard(verdict_rows(read_tsv_extract(spark, path))), "judge", "total_cases",
                "fta_count", "rearrest_count", "revocation_count")
    assert got == [("Ray", 3, 1, 1, 1)]


def test_json_envelopes(spark, scratch):
    docs = {
        "upload-1.json": [{"id": "a", "name": "A", "total_cases": "12", "fta_count": "x", "rearrest_count": "",
                           "revocation_count": "3"}],
        "upload-2.json": {"results": [{"id": "b", "name": "B", "total_cases": "5"},
                                      {"id": "c", "name": "C", "total_cases": "7.5"}]},
        "upload-3.json": {"results": {"bindings": [{"id": {"value": "d"}, "name": {"value": "D"},
                                                    "total_cases": {"value": "9"}}]}},
    }
    for name, body in docs.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            json.dump(body, f, indent=2)
    got = _rows(read_json_feed(spark, scratch, "*.json", r"upload-([0-9]+)\.json$"), "doc_key", "pos", "id",
                "name", "total_cases", "fta_count", "rearrest_count", "revocation_count")
    assert got == [("1", 0, "a", "A", 12, 0, 0, 3), ("2", 0, "b", "B", 5, 0, 0, 0), ("2", 1, "c", "C", 0, 0, 0, 0),
                   ("3", 0, "d", "D", 9, 0, 0, 0)]


def test_mention_counts_equal_brute_force(spark):
    # made-up opinion texts
    texts = [(1, "Before JUDGE  Ann B. Lee, the court held."), (2, "ann b lee wrote; Ann B. Leeds did not"),
             (3, "Per Lee,   J. and John Smith Jr. concurring."), (4, "john smith jr.x and Ann  B.  Lee"),
             (5, "nothing here")]
    names = [("x", "Ann B. Lee"), ("y", "John Smith Jr."), ("z", "Lee"), ("w", "B. Lee")]
    ops = spark.createDataFrame(texts, "doc_id long, text string")
    nm = spark.createDataFrame(names, "key string, phrase string")
    got = dict(_rows(mention_counts(nm, ops, ["key"], "phrase"), "key", "opinion_count"))

    def norm(s):
        return re.sub(r"\s+", " ", s.lower())
    want = {}
    for key, phrase in names:
        p = norm(phrase)
        pat = (r"(?<![a-z0-9_])" if p[0].isalnum() else "") + re.escape(p) + \
              (r"(?![a-z0-9_])" if p[-1].isalnum() else "")
        want[key] = sum(1 for _, t in texts if re.search(pat, norm(t)))
    assert got == want


def test_directory_pages_and_bio_facts(spark):
    # made-up directory page
    html = ('<div class="faq-questions" data-answer="a1"><p> </p><p>Judge Ann Lee</p></div>'
            '<div class="faq-answers" id="a1"><p>Judge Lee graduated from State University. She was '
            'appointed by Governor Jane Public in 2010 and was appointed on March 3, 2011 to the bench.</p>'
            '<p>More   text.</p></div>'
            '<div class="faq-questions" data-answer="a2"><p>Bob Kim</p></div>'
            '<a href="/files/cases.csv">Cases</a><a href="/d/abc-123"></a><a href="/d/xyz">Dataset</a>'
            '<a name="top">Download</a>')
    pages = spark.createDataFrame([(1, "https://example.test", None, html)],
                                  "page_id long, url string, fetched_at timestamp, html string")
    entries = extract_directory_entries(pages)
    assert _rows(entries, "name", "bio") == [
        ("Ann Lee", "Judge Lee graduated from State University. She was appointed by Governor Jane Public in "
                    "2010 and was appointed on March 3, 2011 to the bench. More text.")]
    facts = extract_bio_facts(entries).collect()[0]
    assert facts["education"] == ["graduated from State University"]
    # ignoring case, the appointer runs on into the next word
    assert facts["appointed_by"] == "Governor Jane Public in"
    assert facts["date_start"] == "appointed on March 3, 2011"
    links = _rows(extract_dataset_links(pages), "pos", "text", "href", "kind")
    assert links == [(0, "Cases", "/files/cases.csv", "download"), (2, "Dataset", "/d/xyz", "catalogue")]


def test_files_with_the_same_header_share_a_scan(spark, scratch, capsys):
    headers = ["judge_name,county,internal_case_id", "Judge , COUNTY", '"internal_case_id","arraigning_judge"']
    for i in range(12):
        with open(f"{scratch}/{i:02d}.csv", "w") as file:
            file.write(f"{headers[i % 3]}\n" + f"{i},{i}\n" * 2)
    open(f"{scratch}/empty.csv", "w").close()
    rows = read_arraignment_extracts(spark, scratch)
    assert _rows(rows, "judge") == sorted((str(i),) for i in range(12) for _ in range(2))
    assert {r.internal_case_id for r in rows.collect()} == {"", *(str(i) for i in range(2, 12, 3))}
    rows.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 3
