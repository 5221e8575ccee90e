"""Column expressions for listing prices and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price texts that mean the price is given on request.
ON_APPLICATION = ["Price on Application", "AMV: Price on Application"]
# The first euro amount: a euro sign directly followed by digits and commas.
EURO_AMOUNT = "€([0-9][0-9,]*)"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def price_amount(text: Column) -> Column:
    """Integer euro amount: digits after the first euro sign that a digit follows, commas removed.

    ``£86,000 (€100,000)`` gives 100000; text without such an amount gives NULL.
    """
    digits = F.regexp_extract(text, EURO_AMOUNT, 1)
    return F.when(digits != "", F.regexp_replace(digits, ",", "").try_cast("bigint"))


def price_status(text: Column, amount: Column) -> Column:
    """``on_application``, ``ok`` when an amount was read, else ``unparsed``."""
    return (F.when(text.isin(*ON_APPLICATION), F.lit("on_application"))
             .when(amount.isNotNull(), F.lit("ok"))
             .otherwise(F.lit("unparsed")))


def region_candidate(address: Column) -> Column:
    """Last comma field of an address, trimmed, without ``Co. `` at its start."""
    return strip_ws(F.regexp_replace(strip_ws(F.substring_index(address, ",", -1)), "^Co\\. ", ""))


def first_word(c: Column) -> Column:
    return F.substring_index(c, " ", 1)
