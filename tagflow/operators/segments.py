"""Customer segments: distinct combinations of the five segment attributes
and incremental numbering of new segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.config import SEGMENT_COLUMNS


def _segment_order():
    return [F.col(c).asc_nulls_last() for c in SEGMENT_COLUMNS]


def distinct_segments(attributes: DataFrame) -> DataFrame:
    """Observed combinations of the five attributes, nulls equal."""
    return attributes.select(*SEGMENT_COLUMNS).distinct()


def segment_ids(segments: DataFrame, start: int = 0, col: str = "Seg_ID") -> DataFrame:
    """Number segments densely from `start` in attribute order, nulls last.

    The window has no partition key, but it runs over the distinct segment
    table, whose size is bounded by the combinations of bands, month counts
    and vehicle classes, not by customers.
    """
    w = Window.orderBy(*_segment_order())
    return segments.withColumn(col, (F.row_number().over(w) - 1 + start).cast("long"))


def segment_catalog(attributes: DataFrame) -> DataFrame:
    """Distinct segments with dense ids."""
    return segment_ids(distinct_segments(attributes)).select(*SEGMENT_COLUMNS, "Seg_ID")


def upsert_segments(existing: DataFrame, current: DataFrame) -> DataFrame:
    """Keep every existing segment and id; number segments of `current` that
    the catalog lacks after the largest existing id, in attribute order.
    Rerunning with the result as `existing` adds nothing."""
    keys = list(SEGMENT_COLUMNS)
    cond = [existing[c].eqNullSafe(current[c]) for c in keys]
    new = current.select(*keys).distinct().alias("cur").join(
        existing.alias("old"), cond, "left_anti"
    )
    # One number: the largest id in use.
    top = existing.agg(F.max("Seg_ID")).first()[0]
    start = 0 if top is None else int(top) + 1
    numbered = segment_ids(new, start=start).select(*keys, "Seg_ID")
    return existing.select(*keys, "Seg_ID").unionByName(numbered)
