"""Date-time cleaner for the portal's date formats.

The portal writes dates in eight layouts, tried in this order (Python
``strptime`` notation):

    %d-%m-%Y %I:%M %p, %d-%m-%Y %I:%M:%S %p, %d-%m-%Y %H:%M:%S,
    %d-%m-%Y %H:%M, %d-%m-%Y, %Y-%m-%dT%H:%M:%S, %Y-%m-%d %H:%M:%S, %Y-%m-%d

Day, month, hour, minute and second take one or two digits, the year four.
The layouts do not overlap: the first five are "day first" and the last
three "year first". So one regular expression per family decides the shape
of the white-space-collapsed text, a single ``split`` on non-digits yields
the numbers, and ``try_make_timestamp_ntz`` builds the value, giving null for
an impossible date. No time zone is involved anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsight.functions.text import col_of, let, strip_ws

# Raw text that means "no date" and raises no warning.
EMPTY_DATE_TOKENS = ["", "N/A", "null", "None"]

_D12 = "[0-9]{1,2}"
# Day first: date, optionally a time of two or three fields, optionally AM/PM.
DAY_FIRST = rf"^{_D12}-{_D12}-[0-9]{{4}}( {_D12}:{_D12}(:{_D12})?( [AaPp][Mm])?)?$"
# Year first: date, optionally a three-field time after T or a space.
YEAR_FIRST = rf"^[0-9]{{4}}-{_D12}-{_D12}([Tt ]{_D12}:{_D12}:{_D12})?$"
# A strict ISO timestamp at the start of the text (any suffix is ignored).
ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _number(parts: Column, i: Column | int) -> Column:
    return F.coalesce(F.get(parts, i).try_cast("int"), F.lit(0))


def empty_date(c: Column | str) -> Column:
    """Null or a no-date token: no value and no warning."""
    c = col_of(c)
    return c.isNull() | strip_ws(c).isin(EMPTY_DATE_TOKENS)


def _stamp(shape: Column) -> Column:
    """Timestamp from ``shape`` = struct(source text, day-first flag, 12-hour flag)."""

    def build(parts: Column) -> Column:
        day_first = shape["day_first"]
        hour = _number(parts, 3)
        is_pm = F.upper(shape["source"]).endswith("PM")
        # A 12-hour clock reads 1..12; 12 AM is midnight and 12 PM is noon.
        clock = F.when((hour < 1) | (hour > 12), F.lit(None)).otherwise(
            F.pmod(hour, F.lit(12)) + F.when(is_pm, 12).otherwise(0)
        )
        year, second = _number(parts, F.when(day_first, 2).otherwise(0)), _number(parts, 5)
        # Spark reads second 60 as the next minute, and knows a year 0.
        return F.try_make_timestamp_ntz(
            F.when((year >= 1) & (second < 60), year),
            _number(parts, 1),
            _number(parts, F.when(day_first, 0).otherwise(2)),
            F.when(shape["twelve_hour"], clock).otherwise(hour),
            _number(parts, 4),
            second.cast("decimal(16,6)"),
        )

    return let(F.split(shape["source"], "[^0-9]+"), build)


def _shape(text: Column) -> Column:
    """struct(empty, source, day_first, twelve_hour) of trimmed and collapsed text."""
    t, collapsed = text["t"], text["c"]
    iso = t.rlike(ISO_PREFIX)
    day_first = ~iso & collapsed.rlike(DAY_FIRST)
    year_first = ~iso & collapsed.rlike(YEAR_FIRST)
    return F.struct(
        t.isin(EMPTY_DATE_TOKENS).alias("empty"),
        F.when(iso, F.substring(t, 1, 19)).when(day_first | year_first, collapsed).alias("source"),
        day_first.alias("day_first"),
        (day_first & collapsed.rlike("[AaPp][Mm]$")).alias("twelve_hour"),
    )


def parse_datetime(c: Column | str) -> Column:
    """struct(parsed timestamp_ntz, warned boolean) of raw date text."""
    c = col_of(c)
    trimmed = strip_ws(c)
    text = F.struct(trimmed.alias("t"), F.regexp_replace(trimmed, r"(?U)\s+", " ").alias("c"))

    def finish(shape: Column) -> Column:
        stamp = F.when(shape["source"].isNotNull(), _stamp(shape))
        parsed = F.when(shape["empty"], F.lit(None).cast("timestamp_ntz")).otherwise(stamp)
        return let(
            parsed,
            lambda p: F.named_struct(F.lit("parsed"), p, F.lit("warned"), ~shape["empty"] & p.isNull()),
        )

    result = F.get(F.transform(F.array(text), lambda x: let(_shape(x), finish)), 0)
    none = F.struct(F.lit(None).cast("timestamp_ntz").alias("parsed"), F.lit(False).alias("warned"))
    return F.when(c.isNull(), none).otherwise(result)


def clean_datetime(c: Column | str) -> Column:
    """Parsed ``timestamp_ntz``, or null for empty and unparseable text."""
    return parse_datetime(c)["parsed"]


def datetime_warning(c: Column | str) -> Column:
    """True when non-empty text could not be parsed as a date."""
    return parse_datetime(c)["warned"]
