"""Column expressions for diary values and zone-less times.

Every parser returns NULL for text it cannot read instead of raising, and
produces ``timestamp_ntz`` so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def combine_date_time(date: Column, time: Column) -> Column:
    """``yyyy-MM-dd`` and ``HH:mm:ss`` text to one timestamp_ntz; NULL if either is missing or invalid."""
    text = F.concat_ws(" ", date, time)
    ok = date.isNotNull() & time.isNotNull() & text.rlike(_ISO)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def parse_day_first(text: Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss.SSS`` (up to 6 fraction digits) to timestamp_ntz, NULL if unreadable.

    The separators are checked at their fixed positions and the fields are
    moved into ISO order with substrings; the strict cast then rejects
    non-digits and impossible dates. This avoids a regular expression per
    row on the largest tables.
    """
    n = F.length(text)
    shape = ((n == 19) | ((n >= 21) & (n <= 26) & (F.substring(text, 20, 1) == "."))) & \
        (F.substring(text, 3, 1) == "/") & (F.substring(text, 6, 1) == "/") & \
        (F.substring(text, 11, 1) == " ") & (F.substring(text, 14, 1) == ":") & (F.substring(text, 17, 1) == ":")
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                   F.substring(text, 1, 2), F.substring(text, 11, 16))
    return F.when(shape, iso.try_cast("timestamp_ntz"))


def repair_decimal(text: Column) -> Column:
    """Trimmed text with ``:`` read as the decimal point, as double (``7:0`` gives 7.0)."""
    return F.regexp_replace(F.trim(text), ":", ".").try_cast("double")


def is_decimal(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(DECIMAL), F.lit(False))


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (built from text, so no time zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


EPOCH = dt.datetime(1970, 1, 1)


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts`` (timestamp_ntz in, timestamp_ntz out).

    Plain microsecond arithmetic from the epoch: unlike ``date_trunc``, the
    result stays zone-less and never depends on the session time zone.
    """
    epoch = ntz(EPOCH)
    us = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.timestamp_add("MICROSECOND", us - F.pmod(us, F.lit(seconds * 1_000_000)), epoch)


def hours_since(ts: Column, origin: dt.datetime) -> Column:
    """Hours (with fraction) from ``origin`` to ``ts``."""
    micros = F.timestamp_diff("MICROSECOND", ntz(origin), ts)
    return micros / 3.6e9


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def clock_text(minutes: Column) -> Column:
    """Whole minutes of the day written as ``HH:mm:00``."""
    m = minutes.cast("int")
    return F.format_string("%02d:%02d:00", F.floor(m / 60).cast("int"), F.pmod(m, F.lit(60)))


def round_hour(ts: Column) -> Column:
    """Hour plus minute/60 rounded half to even: 10:30 gives 10, 10:31 gives 11, 23:45 gives 24."""
    return F.bround(F.hour(ts) + F.minute(ts) / 60.0, 0).cast("int")
