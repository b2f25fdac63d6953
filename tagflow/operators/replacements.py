"""Which tag is valid at a given time, where tags replace one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.config import PLACEHOLDER_TAG
from tagflow.sources.sinks import stage

EVENT = "struct<at:timestamp,id:bigint,New_Tag_ID:string>"


def _latest_event(reads: DataFrame, events: DataFrame) -> DataFrame:
    """`reads` with `event`, the latest replacement of `current` made at or before
    `read_at`. Reads and replacements of a tag are put in one order by time, so no
    read meets more than one of them."""
    rows = reads.select(F.col("current").alias("tag"), F.col("read_at").alias("at"), F.lit(1).alias("place"), F.struct(*reads.columns).alias("read"))
    made = events.select("tag", "event.at", F.lit(0).alias("place"), "event")
    order = Window.partitionBy("tag").orderBy("at", "place", "event.id")
    both = rows.unionByName(made, allowMissingColumns=True)
    return both.withColumn("event", F.last("event", ignorenulls=True).over(order)).where("read IS NOT NULL").select("read.*", "event")


def with_charged_tag(reads: DataFrame, replacements: DataFrame, placeholder: str = PLACEHOLDER_TAG) -> DataFrame:
    """`reads` with Charged_Tag_ID, the tag that had taken the place of Tag_ID when
    the read was made.

    Starting from the read's tag, its latest replacement up to then is followed,
    then that of the new tag if it was made later than the one before, and so on.
    Replacements that name the placeholder, or a tag as its own, do not count. Each
    step takes only the reads that moved in the last one."""
    old, new = F.col("Old_Tag_ID"), F.col("New_Tag_ID")
    counted = replacements.where((old != new) & (old != placeholder) & (new != placeholder))
    event = F.struct(F.col("replaced_at").alias("at"), F.col("replacement_id").cast("bigint").alias("id"), new.alias("New_Tag_ID"))
    events = counted.select(old.alias("tag"), event.cast(EVENT).alias("event"))
    columns, tags = reads.columns, events.select(F.col("tag").alias("Tag_ID")).distinct()
    done = reads.join(tags, "Tag_ID", "left_anti").select(*columns, F.col("Tag_ID").alias("Charged_Tag_ID"))
    moving = reads.join(tags, "Tag_ID", "left_semi").select(*columns, F.col("Tag_ID").alias("current"), F.lit(None).cast(EVENT).alias("taken"))
    while True:
        found = stage(_latest_event(moving, events), reads.sparkSession, "tag-replacements")
        later = F.struct("event.at", "event.id") > F.struct("taken.at", "taken.id")
        moves = F.col("event").isNotNull() & (F.col("taken").isNull() | later)
        done = done.unionByName(found.where(~moves).select(*columns, F.col("current").alias("Charged_Tag_ID")))
        moving = found.where(moves).select(*columns, F.col("event.New_Tag_ID").alias("current"), F.col("event").alias("taken"))
        if moving.isEmpty():
            return done
