"""Reference SQL of the extract checks in `quality.py` and of the correction
merge in `corrections.py`, for DuckDB over the stored tables."""

from __future__ import annotations

from tagflow.jobs.retention_sql import PANEL_CTES

_REQUIRED = (
    "['Tag_ID', 'First_Seen', 'Last_Seen', 'Txn_Count', 'Txn_Cost', 'Workday_Txn_Count', "
    "'Workday_Txn_Cost', 'Peak_Txn_Count', 'Peak_Txn_Cost', 'Trip_Count', 'Trip_Cost', "
    "'Workday_Trip_Count', 'Workday_Trip_Cost', 'Peak_Trip_Count', 'Peak_Trip_Cost', 'Vehicle_Type']"
)

_ANY_NULL_MEASURE = (
    "(Txn_Count IS NULL OR Txn_Cost IS NULL OR Workday_Txn_Count IS NULL OR Workday_Txn_Cost IS NULL "
    "OR Peak_Txn_Count IS NULL OR Peak_Txn_Cost IS NULL OR Trip_Count IS NULL OR Trip_Cost IS NULL "
    "OR Workday_Trip_Count IS NULL OR Workday_Trip_Cost IS NULL OR Peak_Trip_Count IS NULL "
    "OR Peak_Trip_Cost IS NULL)"
)

_ALL_COLS = (
    "Tag_ID, source_file, First_Seen, Last_Seen, Txn_Count, Txn_Cost, Workday_Txn_Count, Workday_Txn_Cost, "
    "Peak_Txn_Count, Peak_Txn_Cost, Trip_Count, Trip_Cost, Workday_Trip_Count, Workday_Trip_Cost, "
    "Peak_Trip_Count, Peak_Trip_Cost, Vehicle_Type, Remarks, received_at"
)

_PARSE = (
    "COALESCE(try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S'), try_strptime(trim({c}), '%m/%d/%Y %H:%M'), "
    "try_strptime(trim({c}), '%m/%d/%Y'))"
)

EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT Tag_ID, source_file, Vehicle_Type, Txn_Count, received_at, COUNT(*) AS Copies "
    f"FROM tag_month_usage GROUP BY {_ALL_COLS} HAVING COUNT(*) >= 2"
)

EXTRACT_ROW_QUALITY_SQL = PANEL_CTES + (
    "SELECT m.Month, m.Month_Idx, COUNT(*) AS Rows, COUNT(*) FILTER (WHERE Tag_ID IS NULL) AS Null_Tag, "
    "COUNT(*) FILTER (WHERE Vehicle_Type IS NULL) AS Null_Vehicle, "
    f"COUNT(*) FILTER (WHERE {_ANY_NULL_MEASURE}) AS Null_Measure, "
    "COUNT(*) FILTER (WHERE First_Seen IS NULL OR trim(First_Seen) = '') AS Null_First_Seen, "
    "(SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) FROM (SELECT Month, COUNT(*) AS c FROM um "
    f"  GROUP BY {_ALL_COLS}, Month) g WHERE g.Month = m.Month) AS Repeat_Rows, "
    "COUNT(*) FILTER (WHERE Tag_ID = '0000000000000') AS Placeholder_Rows "
    "FROM um JOIN months m USING (Month) GROUP BY m.Month, m.Month_Idx"
)

MEASURE_CONSISTENCY_CHECKS_SQL = PANEL_CTES + (
    "SELECT Month, COUNT(*) AS Rows, "
    "COUNT(*) FILTER (WHERE Workday_Txn_Count > Txn_Count) AS Workday_Over_Total, "
    "COUNT(*) FILTER (WHERE Peak_Txn_Count > Txn_Count) AS Peak_Over_Total, "
    "COUNT(*) FILTER (WHERE Trip_Count > Txn_Count) AS Trips_Over_Txns, "
    "COUNT(*) FILTER (WHERE Peak_Trip_Count > Trip_Count) AS Peak_Trips_Over_Trips, "
    "COUNT(*) FILTER (WHERE Trip_Cost <> Txn_Cost) AS Trip_Cost_Differs, "
    "COUNT(*) FILTER (WHERE Txn_Cost < 0) AS Negative_Cost, "
    "COUNT(*) FILTER (WHERE Txn_Count = 0) AS Zero_Txns, "
    f"COUNT(*) FILTER (WHERE {_ANY_NULL_MEASURE}) AS Null_Measure FROM um GROUP BY Month"
)

PLACEHOLDER_TAG_ACTIVITY_SQL = PANEL_CTES + (
    "SELECT Month, Vehicle_Type, COUNT(*) AS Rows, COUNT(*) FILTER (WHERE Tag_ID = '0000000000000') AS Placeholder_Rows, "
    "CAST(COALESCE(SUM(Txn_Count), 0) AS BIGINT) AS Txns, "
    "CAST(COALESCE(SUM(Txn_Count) FILTER (WHERE Tag_ID = '0000000000000'), 0) AS BIGINT) AS Placeholder_Txns, "
    "COUNT(*) FILTER (WHERE Tag_ID = '0000000000000') / COUNT(*) AS Placeholder_Row_Share "
    "FROM um GROUP BY Month, Vehicle_Type"
)

VEHICLE_TYPE_SPELLINGS_SQL = (
    "SELECT Vehicle_Type, Canonical, Rows, Tags, COALESCE(Vehicle_Type = Canonical, false) AS Exact FROM ("
    " SELECT Vehicle_Type, CASE lower(trim(Vehicle_Type)) WHEN 'car' THEN 'Car' WHEN 'pickup' THEN 'Pickup'"
    " WHEN 'truck' THEN 'Truck' WHEN 'motorcycle' THEN 'Motorcycle' WHEN 'bus' THEN 'Bus' END AS Canonical,"
    " COUNT(*) AS Rows, COUNT(DISTINCT Tag_ID) AS Tags FROM tag_month_usage GROUP BY Vehicle_Type) t"
)

FIRST_SEEN_PARSE_SQL = (
    "SELECT First_Seen, Rows, ts AS First_Seen_Ts, "
    "CASE WHEN ts IS NULL THEN NULL ELSE CAST(year(ts) * 100 + month(ts) AS VARCHAR) END AS First_Seen_Month, "
    "ts IS NOT NULL AS Valid FROM ("
    f" SELECT First_Seen, COUNT(*) AS Rows, {_PARSE.format(c='First_Seen')} AS ts"
    " FROM tag_month_usage WHERE First_Seen IS NOT NULL GROUP BY First_Seen) t"
)

FIRST_SEEN_CONFLICTS_SQL = (
    "SELECT Tag_ID, COUNT(DISTINCT ts) AS Values, MIN(ts) AS Earliest, MAX(ts) AS Latest FROM ("
    f" SELECT Tag_ID, date_trunc('minute', {_PARSE.format(c='First_Seen')}) AS ts FROM tag_month_usage"
    " WHERE Tag_ID IS NOT NULL) t WHERE ts IS NOT NULL GROUP BY Tag_ID HAVING COUNT(DISTINCT ts) >= 2"
)

_MONTH_RE = "'^[^_/]*_[^_/]*_[^_/]*_([0-9]{4})-([0-9]{1,2})([^0-9]|$)'"

EXTRACT_FILE_MONTHS_SQL = (
    "WITH f AS (SELECT file_name, header, CAST(CAST(regexp_extract(file_name, "
    f"{_MONTH_RE}, 1) AS INT) * 100 + CAST(regexp_extract(file_name, {_MONTH_RE}, 2) AS INT) AS VARCHAR) AS Month"
    " FROM extract_files), m AS (SELECT Month, CAST(row_number() OVER (ORDER BY Month) - 1 AS INTEGER) AS Month_Idx,"
    " count(*) OVER () AS N FROM (SELECT DISTINCT Month FROM f) t)"
    " SELECT file_name, Month, Month_Idx, Month_Idx = N - 1 AS Is_Future,"
    f" len(list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x))) = 0 AS Header_OK FROM f JOIN m USING (Month)"
)

EXTRACT_MANIFEST_CHECK_SQL = (
    "WITH r AS (SELECT source_file AS file_name, COUNT(*) AS n FROM tag_month_usage GROUP BY 1),"
    " j AS (SELECT COALESCE(e.file_name, r.file_name) AS file_name, e.declared_rows, e.header,"
    " e.file_name IS NOT NULL AS listed, CAST(COALESCE(r.n, 0) AS BIGINT) AS Received_Rows"
    " FROM extract_files e FULL JOIN r ON e.file_name = r.file_name)"
    " SELECT file_name, declared_rows, Received_Rows,"
    " CASE WHEN listed THEN declared_rows - Received_Rows END AS Row_Gap,"
    f" CASE WHEN listed THEN list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x)) ELSE [] END AS Missing_Columns,"
    f" CASE WHEN listed THEN list_filter(header, lambda x: NOT list_contains({_REQUIRED}, x)) ELSE [] END AS Extra_Columns,"
    " CASE WHEN NOT listed THEN 'unlisted'"
    f" WHEN len(list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x))) > 0 THEN 'missing_columns'"
    " WHEN declared_rows - Received_Rows > 0 THEN 'short' WHEN declared_rows - Received_Rows < 0 THEN 'over'"
    " ELSE 'ok' END AS Status FROM j"
)

LATE_ARRIVAL_SUMMARY_SQL = PANEL_CTES + (
    "SELECT Month, COUNT(*) FILTER (WHERE delivery_kind = 'regular') AS Regular_Rows,"
    " COUNT(*) FILTER (WHERE delivery_kind = 'supplement') AS Supplement_Rows,"
    " COUNT(*) FILTER (WHERE delivery_kind IS NULL) AS Unlisted_Rows,"
    " COUNT(*) FILTER (WHERE delivery_kind = 'supplement') / COUNT(*) AS Late_Share,"
    " CAST(MAX(floor(epoch(received_at) / 86400.0"
    "   - epoch(CAST(strptime(Month || '01', '%Y%m%d') + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400.0)) AS BIGINT) AS Max_Days_After"
    " FROM um LEFT JOIN (SELECT file_name, delivery_kind FROM extract_files) e ON um.source_file = e.file_name"
    " GROUP BY Month"
)

RESTATEMENT_MERGE_SQL = PANEL_CTES + (
    ", best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Tag_ID, Month, Vehicle_Type"
    " ORDER BY received_at DESC, restatement_id DESC) AS rn FROM usage_restatements) t WHERE rn = 1)"
    " SELECT p.Tag_ID, p.First_Seen, p.Last_Seen, COALESCE(b.Txn_Count, p.Txn_Count) AS Txn_Count,"
    " COALESCE(b.Txn_Cost, p.Txn_Cost) AS Txn_Cost, p.Workday_Txn_Count, p.Workday_Txn_Cost,"
    " COALESCE(b.Peak_Txn_Count, p.Peak_Txn_Count) AS Peak_Txn_Count, p.Peak_Txn_Cost, p.Trip_Count, p.Trip_Cost,"
    " p.Workday_Trip_Count, p.Workday_Trip_Cost, p.Peak_Trip_Count, p.Peak_Trip_Cost, p.Vehicle_Type, p.Month,"
    " p.Month_Idx, p.First_Seen_Month, p.New_Cust_Flag, b.restatement_id IS NOT NULL AS Restated,"
    " b.restatement_id AS Restatement_Id FROM panel p LEFT JOIN best b ON p.Tag_ID = b.Tag_ID"
    " AND p.Month = b.Month AND p.Vehicle_Type = b.Vehicle_Type"
)
