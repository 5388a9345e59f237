"""Text cleaning and lenient parsing of exported values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, at most one decimal point and
# no thousands separator.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Month/day/year with one or two digit month and day and a four digit year.
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's one-argument trim keeps tabs)."""
    return F.btrim(c, F.lit(" \t"))


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks, form feeds)."""
    return F.btrim(c, F.lit(" \t\n\r\f\v"))


def is_plain_number(c: Column) -> Column:
    """True when the text is a plain decimal number, false otherwise (never null)."""
    return F.coalesce(c.rlike(PLAIN_NUMBER), F.lit(False))


def parse_mdy_date(c: Column) -> Column:
    """Parse 'M/d/yyyy' text into a date; anything else, impossible dates included, is null."""
    return F.when(c.rlike(MDY_DATE), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c: Column) -> Column:
    """Parse 'yyyy-MM-dd' text into a date, null when unreadable."""
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def parse_local_timestamp(c: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into a zone-less timestamp, null when unreadable.

    The parts are read with a pattern and assembled with make_timestamp_ntz, so the
    result never depends on the session time zone.
    """
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i).cast("int")

    return F.when(
        c.rlike(pattern),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )
