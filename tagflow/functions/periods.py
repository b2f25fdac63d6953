"""Month keys derived from extract file names, and lookups by month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base name: three '_'-separated tokens, then a token that starts with
# year-month (month padded or not) and is not followed by another digit.
FILE_MONTH_PATTERN = r"^[^_/]*_[^_/]*_[^_/]*_([0-9]{4}-[0-9]{1,2})(?![0-9])"


def month_from_file_name(name: Column) -> Column:
    """`yyyyMM` text of the year-month a file name denotes, or null when the
    name does not follow the extract naming scheme."""
    # A year and month alone are read as the first day of the month.
    first_day = F.regexp_extract(name, FILE_MONTH_PATTERN, 1).try_cast("date")
    return F.left(F.replace(first_day.cast("string"), F.lit("-"), F.lit("")), F.lit(6))


def month_start(month: Column) -> Column:
    """First day of a `yyyyMM` month as a date."""
    return F.to_date(F.concat(month, F.lit("01")), "yyyyMMdd")


def lookup(mapping: dict, key: Column) -> Column:
    """Value of `key` in a small literal mapping, null when absent.

    Used for per-month values, whose number is bounded by the calendar, so
    they travel inside the plan instead of through a join.
    """
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), key)
