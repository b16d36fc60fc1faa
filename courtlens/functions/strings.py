"""Small column helpers shared by every module."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WS_RUN = r"\s+"


def strip_ws(c: Column) -> Column:
    """Trim all white space (``trim`` alone strips only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse white-space runs to one space and trim."""
    return strip_ws(F.regexp_replace(c, WS_RUN, " "))



def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def empty_to_null(c: Column) -> Column:
    """NULL for NULL or '' (white space is kept as a value)."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_empty_value(c: Column, is_array: bool = False) -> Column:
    """Missing in the enrichment sense: NULL, '' or an empty list."""
    if is_array:
        return F.coalesce(F.size(c) == 0, F.lit(True))
    return F.coalesce(c == "", F.lit(True))


def valid_iso_date(c: Column) -> Column:
    """A DATE for real calendar dates written yyyy-mm-dd, else NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def half_up(x: Column, places: int = 0) -> Column:
    """Round half up: floor(x * 10^p + 0.5) / 10^p."""
    scale = 10 ** places
    if places == 0:
        return F.floor(x + F.lit(0.5))
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(float(scale))


def exact_rate_4(count: Column, total: Column) -> Column:
    """count/total rounded half up to 4 places, from integers (0 when total is 0).

    ``(20000*k + n) div (2*n) / 1e4`` avoids the double rounding error of
    ``floor(k/n*1e4 + 0.5)`` on values such as 0.00015.
    """
    return F.when(total > 0, ((F.lit(20000) * count + total) / (F.lit(2) * total)).cast("long")
                  / F.lit(10000.0)).otherwise(F.lit(0.0))


def safe_rate(count: Column, total: Column) -> Column:
    """count/total as a double, 0 when total is 0 or NULL."""
    return F.coalesce(F.try_divide(count.cast("double"), total.cast("double")), F.lit(0.0))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast; its size is one row by construction.
    """
    return df.join(F.broadcast(one_row.withColumn("__one__", F.lit(1))),
                   F.lit(1) == F.col("__one__"), "inner").drop("__one__")
