"""File extracts as they arrive from the feeds: CSV, unquoted TSV and JSON envelopes.

Every reader here declares how a file is parsed and resolves drifting headers
to canonical columns; the row work itself is a normal Spark scan, split across
files (gzip is not splittable, so a gzip file is one task).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical arraignment fields and the header names each has carried over the
# years, in order of preference (the first one present in a file wins).
ARRAIGNMENT_ALIASES = {
    "internal_case_id": ["internal_case_id"],
    "judge": ["judge_name", "arraigning_judge", "judge", "arraignment_judge", "arraigning_judge_name",
              "judge_at_arraignment"],
    "county": ["county_name", "county", "court_county", "arraignment_county"],
    "court": ["court_name", "court", "arraignment_court"],
    "fta": ["warrant_ordered_btw_arraign_and_dispo", "bench_warrant_issued", "bench_warrant", "bench_warrant_ind",
            "ftw_ind", "fta_ind", "failed_to_appear"],
    "rearrest": ["rearrest", "rearrested_while_pending", "rearrest_ind", "rearrested"],
    "revocation": ["remanded_to_jail_at_arraign", "release_revoked", "revoked", "revocation_ind",
                   "remand_to_custody", "remand"],
}


#: Files whose headers are looked up at the same time.
HEADERS_AT_ONCE = 16


class MissingColumnError(ValueError):
    """A required canonical column has no matching header in a file."""


def list_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Paths of the files in ``folder`` matching ``glob`` (names only; contents are not read)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
               .select("path"))
    return sorted(r[0] for r in listing.collect())


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]], required: list[str],
                    source: str = "") -> DataFrame:
    """Select canonical columns from a file whose headers drift.

    Headers are compared trimmed and lower-cased; per canonical name the first
    alias present wins.  A missing required column raises
    :class:`MissingColumnError`; other missing columns read as empty text.
    NULL values (empty fields) become empty strings.
    """
    by_header = {}
    for c in df.columns:
        by_header.setdefault(c.replace("﻿", "").strip().lower(), c)
    cols = []
    for canon, names in aliases.items():
        found = next((by_header[n] for n in names if n in by_header), None)
        if found is None and canon in required:
            raise MissingColumnError(f"no {canon} column in {source or 'input'}: headers {sorted(by_header)}")
        value = F.col(f"`{found}`") if found is not None else F.lit("")
        cols.append(F.coalesce(value.cast("string"), F.lit("")).alias(canon))
    return df.select(*cols)


def read_csv_extract(spark: SparkSession, *paths: str) -> DataFrame:
    """CSV files (plain or gzip) with the same header: quoted fields with doubled quotes, CRLF or LF line ends, blank
    lines skipped, every value as text."""
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .option("inferSchema", "false").option("mode", "PERMISSIVE").csv(list(paths)))


def header_layouts(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files grouped by their header line. Of each file only the beginning is read."""
    def header(path: str) -> str | None:
        line = spark.read.text(path).where(F.trim("value") != "").first()
        return line and line[0]

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(header, paths))
    layouts: dict[str, list[str]] = {}
    for path, line in zip(paths, headers):
        if line is not None:
            layouts.setdefault(line, []).append(path)
    return list(layouts.values())


def read_arraignment_extracts(spark: SparkSession, folder: str, glob: str = "*.csv*",
                              aliases: dict[str, list[str]] = ARRAIGNMENT_ALIASES) -> DataFrame:
    """Every arraignment extract in ``folder`` under canonical column names; empty files have no rows.

    Files can name their columns differently. Those with the same header share a scan, so that there are as many scans as
    layouts, however many files there are.
    """
    parts = [resolve_columns(read_csv_extract(spark, *paths), aliases, ["judge"], paths[0])
             for paths in header_layouts(spark, list_files(spark, folder, glob))]
    none = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in aliases]))
    return reduce(DataFrame.unionByName, parts) if parts else none



# --- unquoted TSV ------------------------------------------------------------------

JUDGE_HEADER_TERMS = ["judge", "court"]
DISPOSITION_HEADER_TERMS = ["disp", "finding", "verdict"]


def read_tsv_extract(spark: SparkSession, path: str) -> DataFrame:
    """An unquoted tab-separated file with a header; quotes are plain characters."""
    return (spark.read.option("header", "true").option("sep", "\t").option("quote", "\u0000")
            .option("inferSchema", "false").csv(path))


def find_header(columns: list[str], terms: list[str]) -> str | None:
    """The first header whose lower-cased text contains any of ``terms``."""
    for c in columns:
        low = c.lower()
        if any(t in low for t in terms):
            return c
    return None


def verdict_rows(tsv: DataFrame) -> DataFrame:
    """(judge, disposition) of a verdict extract, found by header text."""
    judge = find_header(tsv.columns, JUDGE_HEADER_TERMS)
    disp = find_header(tsv.columns, DISPOSITION_HEADER_TERMS)
    if judge is None:
        raise MissingColumnError(f"no judge column among headers {tsv.columns}")
    d = F.col(f"`{disp}`") if disp is not None else F.lit(None).cast("string")
    return tsv.select(F.col(f"`{judge}`").alias("judge"), d.alias("disposition"))


# --- JSON feeds ------------------------------------------------------------------------

FEED_JUDGE = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("id", "name", "total_cases", "fta_count", "rearrest_count", "revocation_count")])
COUNTERS = ["total_cases", "fta_count", "rearrest_count", "revocation_count"]


def _binding_value(c):
    """A field given either as a value or as a {"value": ...} binding object."""
    return F.coalesce(F.get_json_object(c, "$.value"), c)


def read_json_feed(spark: SparkSession, folder: str, glob: str = "*.json",
                   key_pattern: str = r"([0-9]+)\.json$") -> DataFrame:
    """Per-judge JSON documents in any of three envelopes, one judge per row.

    A document is a bare array of judges, ``{"results": [...]}`` or
    ``{"results": {"bindings": [...]}}``.  Each document is one row of text
    (a feed document is one city's roster), parsed under all three shapes;
    the shape that parses wins.  ``doc_key`` is taken from the file name
    with ``key_pattern``; ``pos`` is the 0-based place in the array.
    """
    arr = T.ArrayType(FEED_JUDGE)
    docs = (spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
            .select(F.regexp_extract(F.col("_metadata.file_path"), key_pattern, 1).alias("doc_key"),
                    F.col("value")))
    bare = F.from_json("value", arr)
    results = F.from_json("value", T.StructType([T.StructField("results", arr)])).getField("results")
    bindings = (F.from_json("value", T.StructType([T.StructField("results", T.StructType(
        [T.StructField("bindings", arr)]))])).getField("results").getField("bindings"))
    judges = F.coalesce(bindings, results, bare)
    rows = docs.select("doc_key", F.posexplode(judges).alias("pos", "j"))
    return rows.select(
        "doc_key", F.col("pos").cast("int").alias("pos"),
        _binding_value(F.col("j.id")).alias("id"), _binding_value(F.col("j.name")).alias("name"),
        *[F.coalesce(F.trim(_binding_value(F.col(f"j.{c}"))).try_cast("bigint"), F.lit(0).cast("bigint")).alias(c)
          for c in COUNTERS])
