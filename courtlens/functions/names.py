"""Judge-name styles, id schemes and linkage keys.

All of these are Column expressions, so they run inside whole-stage codegen
on the executors and compose with any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlens.functions.strings import collapse_ws, strip_ws
from courtlens.rules import NAME_TITLES


def title_name(c: Column) -> Column:
    """Lower case, collapse white space, trim, capitalise after each space.

    ``initcap`` capitalises only the first letter after a blank, so
    ``O'BRIEN  SMITH-JONES`` becomes ``O'brien Smith-jones``.
    """
    return F.initcap(collapse_ws(F.lower(c)))


def judge_prefix_name(c: Column) -> Column:
    """Title form with one leading 'Judge ' removed, then 'Judge ' prepended."""
    return F.concat(F.lit("Judge "), F.regexp_replace(title_name(c), r"^(?i)judge ", ""))




def first_last(df_col: str) -> Column:
    """Column expression for the first_last style of column ``df_col``."""
    c = F.col(df_col)
    pos = F.instr(c, ",")
    before = strip_ws(F.substring_index(c, ",", 1))
    after = strip_ws(F.expr(f"substr(`{df_col}`, instr(`{df_col}`, ',') + 1)"))
    return F.when(pos > 0, F.concat(after, F.lit(" "), before)).otherwise(strip_ws(c))


def normalize_names(df: DataFrame, column: str, style: str = "title", out: str | None = None) -> DataFrame:
    """Add ``out`` (default: replace ``column``) with the name in ``style``:
    ``title``, ``judge_prefix`` or ``first_last``."""
    out = out or column
    if style == "title":
        expr = title_name(F.col(column))
    elif style == "judge_prefix":
        expr = judge_prefix_name(F.col(column))
    elif style == "first_last":
        expr = first_last(column)
    else:
        raise ValueError(f"unknown name style {style!r}")
    return df.withColumn(out, expr)


# Id schemes: prefix and the character runs that become '-'.
ID_SCHEMES = {
    "nyoca-": ("[^a-z0-9]+", True),
    "sf-": ("[^a-z0-9]+", True),
    "cc-": (r"\s+", False),
    "hc-": (r"\s+", False),
    "fc-": (r"[,.\s]+", False),
}


def judge_id(c: Column, scheme: str) -> Column:
    """Stable lower-case id of a judge name under one scheme."""
    pattern, trim_ends = ID_SCHEMES[scheme]
    body = F.regexp_replace(F.lower(c), pattern, "-")
    if trim_ends:
        body = F.regexp_replace(body, "^-+|-+$", "")
    return F.concat(F.lit(scheme), body)


def assign_ids(df: DataFrame, column: str, scheme: str, out: str = "id") -> DataFrame:
    return df.withColumn(out, judge_id(F.col(column), scheme))


def id_collisions(names: DataFrame) -> DataFrame:
    """Per (scheme, name, id): how many distinct names of the scheme share the id.

    The window is partitioned by (scheme, id); an id shared by many names is
    exactly the situation being measured, and rows are already distinct.
    """
    w = Window.partitionBy("scheme", "id")
    return names.withColumn("collisions", F.count(F.lit(1)).over(w))


_TITLE_RE = r"^(?i)(?:" + "|".join(t.replace(".", r"\.") for t in NAME_TITLES) + r")\s+"


def with_name_keys(df: DataFrame, column: str = "name") -> DataFrame:
    """Add dir_key, reg_last, reg_first and lookup_name derived from ``column``.

    One leading title is stripped.  With a comma the surname is the first word
    before it and the given name the first word between it and any next comma,
    without a final dot; without a comma the surname is the last word and the
    given name the first.  A single word gives no key.  A trailing 'Jr.' is
    taken as the surname.

    Each part is one regular-expression extraction over the stripped name,
    which keeps the generated code small when Spark fuses these expressions
    into filters and joins downstream.
    """
    s = F.col("__s")
    comma = F.instr(s, ",") > 0
    multi = s.rlike(r"\s")
    last = (F.when(comma, F.regexp_extract(s, r"^([^,\s]*)", 1))
            .when(multi, F.regexp_extract(s, r"(\S+)$", 1)))
    first = (F.when(comma, F.regexp_replace(F.regexp_extract(s, r"^[^,]*,\s*([^,\s]*)", 1), r"\.$", ""))
             .when(multi, F.regexp_extract(s, r"^(\S+)", 1)))
    out = (df.withColumn("__s", strip_ws(F.regexp_replace(strip_ws(F.col(column)), _TITLE_RE, "")))
           .withColumn("__last", last).withColumn("__first", first))
    lc, fc = F.col("__last"), F.col("__first")
    ok = F.coalesce((lc != "") & (fc != ""), F.lit(False))
    return (out
            .withColumn("dir_key", F.when(ok, F.concat(F.regexp_replace(F.lower(lc), "[^a-z]", ""), F.lit("|"),
                                                       F.lower(F.substring(fc, 1, 1)))))
            .withColumn("reg_last", F.when(ok, lc))
            .withColumn("reg_first", F.when(ok, fc))
            .withColumn("lookup_name", F.when(F.instr(s, ",") > 0, F.when(ok, F.concat(fc, F.lit(" "), lc)))
                        .otherwise(s))
            .drop("__s", "__last", "__first"))
