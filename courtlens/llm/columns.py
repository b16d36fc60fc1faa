"""Helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once for each row.

    The optimiser may copy a column's expression to where it is used, also into a function that runs for each element of
    an array; a bound value stays computed.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
