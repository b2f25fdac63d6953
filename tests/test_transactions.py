"""Jobs over toll transactions: against SQL, and trips worked by hand."""

import datetime as dt
import os
import random
import shutil
from decimal import Decimal

import pytest

from compare import compare
from pyspark.sql import functions as F
from tagflow.jobs import streams
from tagflow.jobs import transactions as J
from tagflow.jobs import transactions_sql as sql
from tagflow.sources.sinks import read_latest
from tagflow.sources.tables import read_table

PLACEHOLDER = "0000000000000"
SCHEMA = "txn_id long, Tag_ID string, plaza_id string, read_at timestamp, toll decimal(18,2), Vehicle_Type string"


def reads(spark, *rows):
    """Reads given as tag, UTC time, toll and vehicle class."""
    full = [
        (i, tag, "P01", dt.datetime.fromisoformat(f"{at}+00:00"), None if toll is None else Decimal(toll), vehicle)
        for i, (tag, at, toll, vehicle) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)


@pytest.mark.parametrize(
    "job, query",
    [
        (J.usage_extract_build, sql.USAGE_EXTRACT_BUILD_SQL),
        (J.placeholder_tag_resolution, sql.PLACEHOLDER_TAG_RESOLUTION_SQL),
    ],
)
def test_against_sql(spark, data_root, job, query):
    folder = os.path.join(data_root, "sf0.01")
    ok, message = compare(job(spark, folder), query, folder)
    assert ok, message


def test_trips_by_hand(spark):
    # Friday 14:50 is off peak; the read 30 minutes later continues the trip, the one after 31 starts another.
    rows = [
        ("1", "2016-09-02 14:50:00", "1.00", "Car"),
        ("1", "2016-09-02 15:20:00", "2.00", "Car"),
        ("1", "2016-09-02 15:51:00", None, "Car"),
        (PLACEHOLDER, "2016-09-03 07:00:00", "4.00", None),
        (PLACEHOLDER, "2016-09-03 07:00:00", "4.00", None),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        out = {r["Tag_ID"]: r for r in J.usage_extract(reads(spark, *rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    car, unknown = out["1"], out[PLACEHOLDER]
    assert (car["First_Seen"], car["Last_Seen"]) == ("2016-09-02 14:50:00", "2016-09-02 15:51:00")
    assert (car["Txn_Count"], car["Peak_Txn_Count"], car["Trip_Count"], car["Peak_Trip_Count"]) == (3, 2, 2, 1)
    assert (car["Trip_Cost"], car["Peak_Trip_Cost"], car["Workday_Trip_Cost"]) == (Decimal(3), Decimal(0), Decimal(3))
    assert (unknown["Trip_Count"], unknown["Peak_Trip_Count"], unknown["Workday_Trip_Count"]) == (2, 2, 0)


def test_peak_bands_compared(spark):
    history = spark.createDataFrame(
        [("1", 4, 4), ("1", None, 0), ("2", 0, 0), ("9", 1, 1)], "Tag_ID string, Txn_Count long, Peak_Txn_Count long"
    )
    seen = reads(
        spark,
        ("1", "2016-09-02 07:00:00", "1.00", "Car"),
        ("2", "2016-09-02 12:00:00", "1.00", "Car"),
        ("3", "2016-10-02 12:00:00", "1.00", "Car"),
    )
    out = {r["Tag_ID"]: r for r in J.compare_peak_bands(history, seen, ("201609",)).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"]["Same_Bin"] and out["1"]["Extract_Txns"] == 4
    assert out["2"]["Extract_Peak_Bin"] is None and not out["2"]["Same_Bin"]


def charged(tag, at, swaps):
    """The tag charged for a read, by following the replacements one by one."""
    taken = None
    while True:
        made = [(t, i, new) for i, old, new, t in swaps if old == tag and t <= at and PLACEHOLDER not in (old, new) and old != new]
        if not made or taken and max(made)[:2] <= taken:
            return tag
        *taken, tag = max(made)
        taken = tuple(taken)


def test_reads_are_charged_to_the_valid_tag(spark):
    rng = random.Random(11)
    time = lambda: f"2016-{rng.randint(7, 9):02d}-{rng.randint(1, 28):02d} 00:00:00"
    tags = [*"abcdefg", PLACEHOLDER]
    swaps = [(i, rng.choice(tags), rng.choice(tags), time()) for i in range(40)]
    swaps += [(100 + i, f"old{i}", f"old{i + 1}", f"2016-01-{i + 1:02d} 00:00:00") for i in range(6)]
    rows = [(rng.choice([*tags, None, "x", "old0", "old3"]), time(), rng.choice(("1.00", "-2.50", None)), "Car") for _ in range(300)]
    log = spark.createDataFrame([(i, a, b, dt.datetime.fromisoformat(f"{t}+00:00")) for i, a, b, t in swaps], "replacement_id int, Old_Tag_ID string, New_Tag_ID string, replaced_at timestamp")
    expected = {}
    for tag, at, toll, _ in rows:
        to = charged(tag, at, swaps)
        sums = expected.setdefault((to, at[:4] + at[5:7]), [0, Decimal(0), 0])
        sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + Decimal(toll or 0), sums[2] + (to != tag)
    assert {tuple(r)[:2]: list(r)[2:] for r in J.toll_statements(reads(spark, *rows), log).collect()} == expected
    assert J.toll_statements(reads(spark, *rows), log.limit(0)).where("Moved_Txns > 0").count() == 0


def test_trips_of_a_stream(spark, data_root, tmp_path):
    """Reads in four files, the early ones last, with a restart in between."""
    stored = read_table(spark, os.path.join(data_root, "sf0.001"), J.TRANSACTION_TABLE)
    table, later = tmp_path / "in" / f"{J.TRANSACTION_TABLE}.parquet", tmp_path / "later"
    part = F.pmod(F.xxhash64("txn_id"), F.lit(4))
    for k in (3, 2):
        stored.where(part == k).coalesce(1).write.mode("append").parquet(str(table))
    job = lambda: streams.streaming_toll_trips(spark, str(tmp_path / "in"), str(tmp_path / "run"), files_per_batch=1)
    assert job().agg(F.sum("Txn_Count")).first()[0] == stored.where(part > 1).count()
    for k in (1, 0):
        stored.where(part == k).coalesce(1).write.mode("append").parquet(str(later))
    for file in later.glob("part-*"):
        shutil.copy(file, table / f"later-{file.name}")
    trips = job()
    key = ["Tag_ID", "Vehicle_Type", "Month"]
    counted = trips.groupBy(*key).agg(F.count("Trip_ID").alias("Trip_Count"), F.sum("Txn_Count").alias("Txn_Count"), F.sum("Trip_Cost").cast("decimal(18,2)").alias("Trip_Cost"))
    extract = J.usage_extract(stored).select(*counted.columns)
    assert counted.exceptAll(extract).count() == extract.exceptAll(counted).count() == 0
    assert trips.select("Trip_ID").distinct().count() == trips.count()
    # What the last batch wrote as closed is final here, as nothing came after it.
    closed = read_latest(spark, str(tmp_path / "run" / "closed"))
    assert 0 < closed.count() < trips.count() and closed.exceptAll(trips).count() == 0
