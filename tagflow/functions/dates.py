"""Parsing of the First_Seen text and date arithmetic on receipt times.

First_Seen arrives as text in more than one format, depending on the file
that carried it. Parsing yields a zone-free local date-time that
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_US_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _when_like(text: Column, pattern: str, iso: str = "") -> Column:
    """The date-time of text in one format, by way of its ISO form; null for other
    text and for dates that do not exist. Each pattern is matched once or twice a
    row, not once for every part of the date."""
    plain = F.regexp_replace(text, pattern, iso) if iso else text
    return F.when(text.rlike(pattern), plain.try_cast("timestamp_ntz"))


def _iso(text: Column) -> Column:
    return _when_like(text, _ISO)


def _us_time(text: Column) -> Column:
    return _when_like(text, _US_TIME, "$3-$1-$2 $4:$5:00")


def _us_date(text: Column) -> Column:
    return _when_like(text, _US_DATE, "$3-$1-$2 00:00:00")


_PARSERS = {
    "yyyy-MM-dd HH:mm:ss": _iso,
    "M/d/yyyy H:mm": _us_time,
    "M/d/yyyy": _us_date,
}


def try_parse_first_seen(col: Column, formats=tuple(_PARSERS)) -> Column:
    """First_Seen text as TIMESTAMP_NTZ; null when blank or in no format."""
    text = F.trim(col)
    unknown = [f for f in formats if f not in _PARSERS]
    if unknown:
        raise ValueError(f"unsupported First_Seen formats: {unknown}")
    return F.coalesce(*[_PARSERS[f](text) for f in formats])


def is_blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def parse_first_seen(col: Column, formats=tuple(_PARSERS)) -> Column:
    """Like `try_parse_first_seen`, but non-blank text that matches no format
    fails the query, naming the offending text."""
    unparsed = F.raise_error(F.concat(F.lit("First_Seen matches no accepted format: '"), col, F.lit("'")))
    return F.coalesce(try_parse_first_seen(col, formats), F.when(~is_blank(col), unparsed))


def year_month(ts: Column) -> Column:
    """`yyyyMM` text of a timestamp or date, null for null."""
    return F.when(ts.isNotNull(), (F.year(ts) * 100 + F.month(ts)).cast("string"))


def new_customer_flag(month: Column, first_seen_month: Column) -> Column:
    """'Brand New' in the month a tag was first seen, else 'Existing'."""
    return F.when(month == first_seen_month, F.lit("Brand New")).otherwise(F.lit("Existing"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def days_after(ts: Column, day: Column) -> Column:
    """Whole days (floor) from midnight UTC of `day` to the instant `ts`."""
    seconds = F.unix_seconds(ts) - F.unix_date(day).cast("long") * 86400
    return F.floor(seconds / 86400).cast("long")


def utc_time(instant: Column) -> Column:
    """UTC date-time of a timestamp, fractions of a second dropped, whatever the
    session's time zone."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
