"""Extract files as text: binding by name, header checks, round trips."""

import csv
import os
import random
import tempfile

import pytest

from tagflow.config import ATTRIBUTE_COLUMNS
from tagflow.jobs.common import write_and_read_csv
from tagflow.jobs.retention import latest_outputs
from tagflow.sources.sinks import COMPRESSION_CONF, CSV_OPTIONS

HEADER = (
    "Tag_ID,First_Seen,Last_Seen,Txn_Count,Txn_Cost,Workday_Txn_Count,Workday_Txn_Cost,Peak_Txn_Count,"
    "Peak_Txn_Cost,Trip_Count,Trip_Cost,Workday_Trip_Count,Workday_Trip_Cost,Peak_Trip_Count,Peak_Trip_Cost,"
    "Vehicle_Type"
)


def _row(tag, txn, cost, vehicle="Car"):
    return f"{tag},2016-09-01 00:00:00,2016-09-28 12:00:00,{txn},{cost},1,1.00,2,2.00,3,3.00,4,4.00,5,5.00,{vehicle}"


def _write(folder, name, header, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write(header + "\n" + "".join(line + "\n" for line in lines))


@pytest.mark.parametrize("codec", [None, "lz4", "none"])
def test_attribute_round_trip(spark, codec):
    # Made-up rows with awkward text: commas, quotes, spaces, empty and null.
    rows = [
        ("0001", "1: Very Low", None, 3, 10, 1.5, " Car", -999.0, "1:Fast Decline", 0.0, 0, "NO", "TRAIN", 2.25, 1),
        ('a,"b"', "", "2: Peak <= 25%", 1, 0, -0.1, "car ", 0.012345678901, "3: Stable", 1e-5, 2, "YES", "TEST", 0.0, 0),
    ]
    schema = (
        "Tag_ID string, Avg_Monthly_Txn_Bin string, Perc_Peak_Bin string, Months_Showed_Up bigint, Total_Txn bigint, "
        "Total_Cost double, Vehicle_Type string, Txn_Growth_Slope double, Txn_Growth_Bin string, Txn_Cost_Future double, "
        "Txn_Count_Future bigint, Retained string, Train_Test_Flag string, Txn_Cost_Recent double, Txn_Count_Recent bigint"
    )
    df = spark.createDataFrame(rows, schema)
    assert tuple(df.columns) == ATTRIBUTE_COLUMNS
    if codec is None:
        spark.conf.unset(COMPRESSION_CONF)
    else:
        spark.conf.set(COMPRESSION_CONF, codec)
    try:
        out = os.path.join(tempfile.mkdtemp(), "out")
        back = write_and_read_csv(spark, df, out)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.unset(COMPRESSION_CONF)
    suffix = {None: ".csv.gz", "lz4": ".csv.lz4", "none": ".csv"}[codec]
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert parts and all(f.endswith(suffix) for f in parts)
