"""Telling whole rows apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """128 bits that are the same for rows identical in all `columns`, nulls included.

    Grouping by it shuffles 16 bytes a row in place of long texts."""
    # Hash functions pass over nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*reversed(columns), nulls).alias("b"))
