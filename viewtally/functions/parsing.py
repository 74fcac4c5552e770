"""Strict readers of integer fields captured as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then decimal digits: the text of a JSON integer, bare or quoted.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def int32_or_null(text: Column) -> Column:
    """The 32-bit integer written in ``text``, or null when it is not one."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def int64_or_null(text: Column) -> Column:
    """The 64-bit integer written in ``text``, or null when it is not one."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
