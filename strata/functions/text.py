"""Native column expressions for titles, token lists and tag text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title's release-year suffix: a space, four digits in brackets, at the end.
YEAR_SUFFIX = r" \(([0-9]{4})\)$"


def title_and_year(title: Column) -> tuple[Column, Column]:
    """Split ``Name (yyyy)`` into the year-less name and the integer year.

    The title is trimmed of spaces first; without a year suffix the whole
    trimmed title stays and the year is NULL (no positional cutting).
    """
    t = F.trim(title)
    has_year = t.rlike(YEAR_SUFFIX)
    name = F.when(has_year, F.trim(F.regexp_replace(t, YEAR_SUFFIX, ""))).otherwise(t)
    year = F.when(has_year, F.regexp_extract(t, YEAR_SUFFIX, 1).try_cast("int"))
    return name, year


def split_tokens(text: Column, sep: str = "|") -> Column:
    """Array of the non-empty tokens of ``text`` split on a literal separator."""
    parts = F.split(F.coalesce(text, F.lit("")), re.escape(sep))
    return F.filter(parts, lambda s: F.length(s) > 0)


def join_with_blanks(cols: list[Column], sep: str = ", ", blank: str = " ") -> Column:
    """Join columns with ``sep``, writing a NULL as ``blank`` instead of skipping it."""
    return F.array_join(F.array(*cols), sep, blank)
