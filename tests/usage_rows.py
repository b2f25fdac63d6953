"""Builders of small usage tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

USAGE_SCHEMA = (
    "Tag_ID string, source_file string, First_Seen string, Last_Seen string, "
    "Txn_Count bigint, Txn_Cost decimal(18,2), Workday_Txn_Count bigint, Workday_Txn_Cost decimal(18,2), "
    "Peak_Txn_Count bigint, Peak_Txn_Cost decimal(18,2), Trip_Count bigint, Trip_Cost decimal(18,2), "
    "Workday_Trip_Count bigint, Workday_Trip_Cost decimal(18,2), Peak_Trip_Count bigint, "
    "Peak_Trip_Cost decimal(18,2), Vehicle_Type string, Remarks string, received_at timestamp"
)


def month_file(month: str, office: str = "o00001", padded: bool = False) -> str:
    y, m = int(month[:4]), int(month[4:])
    mm = f"{m:02d}" if padded else str(m)
    return f"cust_month_summary_{y}-{mm}_{office}.csv"


def usage_row(tag, month, vehicle, txn, peak, cost, first_seen=None, **kw):
    """One extract row; the nine measures the retention table does not use
    get distinct constants so a swapped column would show."""
    y, m = int(month[:4]), int(month[4:])
    first = first_seen if first_seen is not None else f"{y:04d}-{m:02d}-01 00:00:00"
    row = {
        "Tag_ID": tag,
        "source_file": month_file(month),
        "First_Seen": first,
        "Last_Seen": f"{y:04d}-{m:02d}-28 12:00:00",
        "Txn_Count": txn,
        "Txn_Cost": None if cost is None else Decimal(str(cost)),
        "Workday_Txn_Count": 3,
        "Workday_Txn_Cost": Decimal("4.00"),
        "Peak_Txn_Count": peak,
        "Peak_Txn_Cost": Decimal("5.00"),
        "Trip_Count": 6,
        "Trip_Cost": Decimal("7.00"),
        "Workday_Trip_Count": 8,
        "Workday_Trip_Cost": Decimal("9.00"),
        "Peak_Trip_Count": 10,
        "Peak_Trip_Cost": Decimal("11.00"),
        "Vehicle_Type": vehicle,
        "Remarks": None,
        "received_at": dt.datetime(y + (m == 12), (m % 12) + 1, 5),
    }
    row.update(kw)
    return row


def usage_df(spark, rows):
    from tagflow.config import USAGE_COLUMNS

    cols = [c.split()[0] for c in USAGE_SCHEMA.split(", ")]
    assert set(USAGE_COLUMNS) <= set(cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], USAGE_SCHEMA)
