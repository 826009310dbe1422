"""Lenient and strict parsers for the text a point-of-sale export carries.

All of them are built-in column expressions, so they run inside whole-stage code generation
and never leave the JVM. Lenient parsers turn unreadable text into NULL (ANSI mode is on by
default, so each uses a `try_` form); strict ones raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns the lenient date parser accepts, tried in this order.
DATE_FORMATS = ["yyyy-M-d", "yyyy/M/d", "M/d/yyyy"]

# ISO timestamps whose date part is taken: seconds, their fraction and the zone may be missing.
_ISO_TIMESTAMP = r"^(\d{4}-\d{1,2}-\d{1,2})[T ](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:?\d{2})?\z"

_H_M_S = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
_H_M_S_AMPM = r"^(\d{1,2}):(\d{1,2}):(\d{1,2}) ?([AaPp][Mm])\z"
_H_M = r"^(\d{1,2}):(\d{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: list[str] | None = None) -> Column:
    """Text to date under the accepted formats; anything else (junk, impossible dates,
    surrounding white space, NULL) becomes NULL."""
    c = _col(c)
    tries = [F.try_to_date(c, fmt) for fmt in (formats or DATE_FORMATS)]
    return F.coalesce(*tries, F.try_to_date(F.regexp_extract(c, _ISO_TIMESTAMP, 1), "yyyy-M-d"))


def _clock(h: Column, m: Column, s: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", h, m, s)


def strict_time(c: str | Column) -> Column:
    """`H:m:s` text (one or two digits each, hour 0-23, minute and second 0-59) as padded
    `HH:mm:ss`; anything else, AM/PM forms included, becomes NULL."""
    c = _col(c)
    h = F.regexp_extract(c, _H_M_S, 1).cast("int")
    m = F.regexp_extract(c, _H_M_S, 2).cast("int")
    s = F.regexp_extract(c, _H_M_S, 3).cast("int")
    ok = c.rlike(_H_M_S) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, _clock(h, m, s))


def loose_time(c: str | Column) -> Column:
    """The strict rule first, then `h:m:s AM/PM` on a 12-hour clock (case-insensitive),
    then `H:m`; anything else becomes NULL."""
    c = _col(c)
    h12 = F.regexp_extract(c, _H_M_S_AMPM, 1).cast("int")
    m12 = F.regexp_extract(c, _H_M_S_AMPM, 2).cast("int")
    s12 = F.regexp_extract(c, _H_M_S_AMPM, 3).cast("int")
    pm = F.upper(F.regexp_extract(c, _H_M_S_AMPM, 4)) == "PM"
    hour24 = F.when(pm, F.when(h12 == 12, 12).otherwise(h12 + 12)).otherwise(F.when(h12 == 12, 0).otherwise(h12))
    ampm_ok = c.rlike(_H_M_S_AMPM) & (h12 >= 1) & (h12 <= 12) & (m12 <= 59) & (s12 <= 59)
    hh = F.regexp_extract(c, _H_M, 1).cast("int")
    mm = F.regexp_extract(c, _H_M, 2).cast("int")
    hm_ok = c.rlike(_H_M) & (hh <= 23) & (mm <= 59)
    return F.coalesce(
        strict_time(c),
        F.when(ampm_ok, _clock(hour24, m12, s12)),
        F.when(hm_ok, _clock(hh, mm, F.lit(0))),
    )


def strict_time_or_fail(c: str | Column) -> Column:
    """Padded `HH:mm:ss` of an `H:m:s` text, failing the query on NULL or unreadable time."""
    c = _col(c)
    parsed = strict_time(c)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable time: "), F.coalesce(c, F.lit("NULL"))))
    )


def date_or_fail(c: str | Column) -> Column:
    """The date itself, failing the query when it is NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), c).otherwise(F.raise_error(F.lit("missing transaction_date")))


def normalize_id(c: str | Column) -> Column:
    """Id text such as `5.0` or ` 5 ` to integer text: trimmed, read as a decimal number,
    truncated toward zero. Empty or non-numeric text becomes NULL, and so do numbers of more than
    38 digits.

    The expression stands in most loads three times and more, so it is kept to casts: patterns
    made the generated code too long to be compiled."""
    text = F.trim(_col(c).cast("string"))
    within_64_bits = F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.coalesce(within_64_bits.cast("string"), text.try_cast("decimal(38,0)").cast("string"))


def duration_to_time(c: str | Column) -> Column:
    """A time held as a duration since midnight (a day-time interval) to `HH:mm:ss`,
    wrapping at 24 hours; NULL stays NULL."""
    midnight = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(midnight + _col(c), "HH:mm:ss")
