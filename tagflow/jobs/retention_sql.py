"""Reference SQL of the retention jobs, for DuckDB over the stored tables.

Each constant states, as plain SQL over the views `tag_month_usage` (and
friends), what the job of the same name in `retention.py` returns. Tests run
both and compare. The SQL computes everything row by row — ranks with window
functions, slopes with `regr_slope` over the replicated detail rows — so it
is an independent check of the aggregated formulas the Spark plans use.
"""

from __future__ import annotations

_MONTH_RE = "'^[^_/]*_[^_/]*_[^_/]*_([0-9]{4})-([0-9]{1,2})([^0-9]|$)'"

PANEL_CTES = f"""
WITH um AS (
  SELECT *, CAST(CAST(regexp_extract(source_file, {_MONTH_RE}, 1) AS INT) * 100
              + CAST(regexp_extract(source_file, {_MONTH_RE}, 2) AS INT) AS VARCHAR) AS Month
  FROM tag_month_usage
), months AS (
  SELECT Month, CAST(row_number() OVER (ORDER BY Month) - 1 AS INTEGER) AS Month_Idx,
         count(*) OVER () AS N
  FROM (SELECT DISTINCT Month FROM um) t
), p1 AS (
  SELECT Tag_ID,
         COALESCE(try_strptime(trim(First_Seen), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(First_Seen), '%m/%d/%Y %H:%M'),
                  try_strptime(trim(First_Seen), '%m/%d/%Y')) AS First_Seen,
         Last_Seen, Txn_Count, Txn_Cost, Workday_Txn_Count, Workday_Txn_Cost,
         Peak_Txn_Count, Peak_Txn_Cost, Trip_Count, Trip_Cost, Workday_Trip_Count,
         Workday_Trip_Cost, Peak_Trip_Count, Peak_Trip_Cost, Vehicle_Type,
         Month, Month_Idx, N
  FROM um JOIN months USING (Month)
), panel AS (
  SELECT *, CASE WHEN First_Seen IS NULL THEN NULL
                 ELSE CAST(year(First_Seen) * 100 + month(First_Seen) AS VARCHAR) END AS First_Seen_Month,
         CASE WHEN Month = CAST(year(First_Seen) * 100 + month(First_Seen) AS VARCHAR)
              THEN 'Brand New' ELSE 'Existing' END AS New_Cust_Flag
  FROM p1
), hist AS (SELECT * FROM panel WHERE Month_Idx < N - 1
), fut AS (SELECT * FROM panel WHERE Month_Idx = N - 1
), rec AS (SELECT * FROM panel WHERE Month_Idx = N - 2
), summ AS (
  SELECT Tag_ID, Vehicle_Type,
         CAST(COALESCE(SUM(Txn_Count), 0) AS BIGINT) AS Total_Txn,
         CAST(COUNT(*) AS BIGINT) AS Months_Showed_Up,
         CAST(COALESCE(SUM(Txn_Cost), 0) AS DOUBLE) AS Total_Cost,
         CAST(COALESCE(SUM(Peak_Txn_Count), 0) AS BIGINT) AS Total_Peak_Txns,
         CAST(COALESCE(SUM(Workday_Txn_Count), 0) AS BIGINT) AS Total_Workday_Txns,
         CAST(COALESCE(SUM(Trip_Count), 0) AS BIGINT) AS Total_Trip_Count,
         CAST(COALESCE(SUM(Trip_Cost), 0) AS DOUBLE) AS Total_Trip_Cost,
         CAST(COALESCE(SUM(Peak_Trip_Count), 0) AS BIGINT) AS Total_Peak_Trips,
         CAST(COALESCE(SUM(Workday_Trip_Count), 0) AS BIGINT) AS Total_Workday_Trips,
         MAX(Month) AS Last_Month,
         MAX(CASE WHEN Txn_Count > 0 THEN Month END) AS Last_Active_Month
  FROM hist WHERE Tag_ID IS NOT NULL AND Vehicle_Type IS NOT NULL
  GROUP BY Tag_ID, Vehicle_Type
), b0 AS (
  SELECT *, CAST(Total_Txn AS DOUBLE) / Months_Showed_Up AS Avg_Txns,
         CAST(Total_Peak_Txns AS DOUBLE) / NULLIF(Total_Txn, 0) AS Perc_Peak
  FROM summ
), bands AS (
  SELECT *,
    CASE WHEN Avg_Txns > 0 AND Avg_Txns <= 5 THEN '1: Very Low'
         WHEN Avg_Txns > 5 AND Avg_Txns <= 10 THEN '2: Low'
         WHEN Avg_Txns > 10 AND Avg_Txns <= 15 THEN '3: Medium'
         WHEN Avg_Txns > 15 AND Avg_Txns <= 25 THEN '4: High'
         WHEN Avg_Txns > 25 AND Avg_Txns <= 50 THEN '5: Very High'
         WHEN Avg_Txns > 50 AND Avg_Txns <= 10000 THEN '6: Ext High' END AS Avg_Monthly_Txn_Bin,
    CASE WHEN Perc_Peak > -1 AND Perc_Peak <= 0 THEN '1: Peak = 0%'
         WHEN Perc_Peak > 0 AND Perc_Peak <= 0.25 THEN '2: Peak <= 25%'
         WHEN Perc_Peak > 0.25 AND Perc_Peak <= 0.5 THEN '3: Peak <= 50%'
         WHEN Perc_Peak > 0.5 AND Perc_Peak <= 0.75 THEN '4: Peak <= 75%'
         WHEN Perc_Peak > 0.75 AND Perc_Peak <= 0.999999 THEN '5: Peak < 99.99%'
         WHEN Perc_Peak > 0.999999 AND Perc_Peak <= 1 THEN '6: Peak = 100%' END AS Perc_Peak_Bin
  FROM b0
), seas AS (
  SELECT Month, CAST(COALESCE(SUM(Txn_Count), 0) AS BIGINT) AS Total_Month_Txn FROM hist GROUP BY Month
), seas2 AS (
  SELECT Month, Total_Month_Txn,
         CAST(Total_Month_Txn AS DOUBLE) / NULLIF(SUM(Total_Month_Txn) OVER (), 0) AS Seasonality
  FROM seas
), d0 AS (
  SELECT h.*, h.Vehicle_Type AS Vehicle_Type_x, b.Vehicle_Type AS Vehicle_Type_y,
         b.Total_Txn, b.Months_Showed_Up, b.Total_Cost, b.Total_Peak_Txns, b.Total_Workday_Txns,
         b.Total_Trip_Count, b.Total_Trip_Cost, b.Total_Peak_Trips, b.Total_Workday_Trips,
         b.Avg_Txns, b.Perc_Peak, b.Avg_Monthly_Txn_Bin, b.Perc_Peak_Bin,
         s.Total_Month_Txn, s.Seasonality,
         CAST(h.Txn_Count AS DOUBLE) / NULLIF(s.Seasonality, 0) AS Txn_Count_Adj
  FROM hist h JOIN bands b ON h.Tag_ID = b.Tag_ID
  LEFT JOIN seas2 s ON h.Month = s.Month
), d1 AS (
  SELECT *,
    CAST(rank() OVER (PARTITION BY Tag_ID ORDER BY Month) AS DOUBLE)
      + (count(*) OVER (PARTITION BY Tag_ID, Month) - 1) / 2.0 AS Rank,
    SUM(Txn_Count_Adj) OVER (PARTITION BY Tag_ID) AS Total_Txn_Count_Adj
  FROM d0
), d2 AS (
  SELECT *, Txn_Count_Adj / NULLIF(Total_Txn_Count_Adj, 0) AS Perc_Txns,
         COALESCE(CAST(Txn_Cost AS DOUBLE) / NULLIF(Total_Cost, 0), 0.0) AS Perc_Rev
  FROM d1
), slopes AS (
  SELECT t.Tag_ID,
    COALESCE(CASE WHEN COUNT(e.Tag_ID) > 0 AND COUNT(e.Perc_Txns) = COUNT(e.Tag_ID)
                       AND MIN(e.Rank) < MAX(e.Rank) THEN regr_slope(e.Perc_Txns, e.Rank) END, -999.0) AS Txn_Growth_Slope,
    COALESCE(CASE WHEN COUNT(e.Tag_ID) > 0 AND MIN(e.Rank) < MAX(e.Rank)
                  THEN regr_slope(e.Perc_Rev, e.Rank) END, -999.0) AS Rev_Growth_Slope
  FROM (SELECT DISTINCT Tag_ID FROM d2) t
  LEFT JOIN (SELECT * FROM d2 WHERE Months_Showed_Up >= 3) e ON t.Tag_ID = e.Tag_ID
  GROUP BY t.Tag_ID
), base AS (
  SELECT b.*, COALESCE(s.Txn_Growth_Slope, -999.0) AS Txn_Growth_Slope,
    CASE WHEN round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) > -99999 AND round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) <= -0.04 THEN '1:Fast Decline'
         WHEN round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) > -0.04 AND round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) <= -0.01 THEN '2:Slow Decline'
         WHEN round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) > -0.01 AND round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) <= 0.01 THEN '3: Stable'
         WHEN round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) > 0.01 AND round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) <= 0.04 THEN '4: Slow Growth'
         WHEN round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) > 0.04 AND round(COALESCE(s.Txn_Growth_Slope, -999.0), 12) <= 999999 THEN '5: Fast Growth' END AS Txn_Growth_Bin
  FROM bands b LEFT JOIN slopes s ON b.Tag_ID = s.Tag_ID
), labelled AS (
  SELECT b.*, CAST(COALESCE(f.Txn_Count, 0) AS BIGINT) AS Txn_Count_Future,
         CAST(COALESCE(CAST(f.Txn_Cost AS DOUBLE), 0.0) AS DOUBLE) AS Txn_Cost_Future,
         CASE WHEN COALESCE(f.Txn_Count, 0) <= 0 THEN 'NO' ELSE 'YES' END AS Retained
  FROM base b LEFT JOIN (SELECT * FROM fut WHERE Tag_ID IS NOT NULL) f ON b.Tag_ID = f.Tag_ID
)
"""

_PANEL_COLS = (
    "Tag_ID, First_Seen, Last_Seen, Txn_Count, Txn_Cost, Workday_Txn_Count, Workday_Txn_Cost, "
    "Peak_Txn_Count, Peak_Txn_Cost, Trip_Count, Trip_Cost, Workday_Trip_Count, Workday_Trip_Cost, "
    "Peak_Trip_Count, Peak_Trip_Cost, Vehicle_Type, Month, Month_Idx, First_Seen_Month, New_Cust_Flag"
)

MONTHLY_PANEL_LOAD_SQL = PANEL_CTES + f"SELECT {_PANEL_COLS} FROM panel"

HISTORY_PANEL_SLICE_SQL = PANEL_CTES + f"SELECT {_PANEL_COLS} FROM hist"

FUTURE_MONTH_SUMMARY_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Month_Idx, Txn_Cost AS Txn_Cost_Future, Txn_Count AS Txn_Count_Future FROM fut"
)

RECENT_MONTH_SUMMARY_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Month_Idx, Txn_Cost AS Txn_Cost_Recent, Txn_Count AS Txn_Count_Recent FROM rec"
)

CUSTOMER_SUMMARY_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Vehicle_Type, Total_Txn, Months_Showed_Up, Total_Cost, Total_Peak_Txns, "
    "Total_Workday_Txns, Total_Trip_Count, Total_Trip_Cost, Total_Peak_Trips, Total_Workday_Trips FROM summ"
)

CUSTOMER_USAGE_BANDS_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Vehicle_Type, Avg_Txns, Perc_Peak, Avg_Monthly_Txn_Bin, Perc_Peak_Bin FROM bands"
)

USAGE_PEAK_BAND_MATRIX_SQL = PANEL_CTES + (
    "SELECT Avg_Monthly_Txn_Bin, Perc_Peak_Bin, COUNT(*) AS Customers, CAST(SUM(Total_Txn) AS BIGINT) AS Txns "
    "FROM bands GROUP BY ALL"
)

TREND_ELIGIBLE_CUSTOMERS_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Vehicle_Type, COUNT(*) AS Months_Showed_Up, COUNT(DISTINCT Month) AS Distinct_Months "
    "FROM hist WHERE Tag_ID IS NOT NULL AND Vehicle_Type IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 3"
)

TOP_TOLL_CUSTOMERS_PER_VEHICLE_SQL = PANEL_CTES + (
    "SELECT Vehicle_Type, CAST(Rank AS INTEGER) AS Rank, Tag_ID, Total_Cost, Total_Txn FROM ("
    " SELECT *, row_number() OVER (PARTITION BY Vehicle_Type ORDER BY Total_Cost DESC, Tag_ID) AS Rank FROM summ"
    ") t WHERE Rank <= 10"
)

VEHICLE_TYPE_CHANGES_SQL = PANEL_CTES + (
    "SELECT Tag_ID, list_sort(list(DISTINCT Vehicle_Type)) AS Vehicle_Types, MIN(Month) AS First_Month, "
    "MAX(Month) AS Last_Month FROM hist WHERE Tag_ID IS NOT NULL AND Vehicle_Type IS NOT NULL "
    "GROUP BY Tag_ID HAVING COUNT(DISTINCT Vehicle_Type) >= 2"
)

MONTH_SEASONALITY_SQL = PANEL_CTES + "SELECT Month, Total_Month_Txn, Seasonality FROM seas2"

ACTIVE_MONTH_RANK_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Month, Vehicle_Type_x, Vehicle_Type_y, Txn_Count, Rank FROM d2"
)

SEASONAL_SHARES_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Month, Vehicle_Type_x, Vehicle_Type_y, Txn_Count, Txn_Cost, Seasonality, Txn_Count_Adj, "
    "Total_Txn_Count_Adj, Perc_Txns, Perc_Rev FROM d2"
)

ADJUSTED_TOTALS_SQL = PANEL_CTES + (
    "SELECT Tag_ID, SUM(Txn_Count_Adj) AS Total_Txn_Count_Adj, COUNT(*) AS Detail_Rows FROM d2 GROUP BY Tag_ID"
)

CUSTOMER_GROWTH_SLOPES_SQL = PANEL_CTES + "SELECT Tag_ID, Txn_Growth_Slope, Rev_Growth_Slope FROM slopes"

GROWTH_BAND_DISTRIBUTION_SQL = PANEL_CTES + (
    "SELECT Txn_Growth_Bin, Txn_Growth_Slope <> -999 AS Has_Trend, COUNT(*) AS Customers FROM base GROUP BY ALL"
)

_GROWTH_BIN = """CASE WHEN round({c}, 12) > -99999 AND round({c}, 12) <= -0.04 THEN '1:Fast Decline'
     WHEN round({c}, 12) > -0.04 AND round({c}, 12) <= -0.01 THEN '2:Slow Decline'
     WHEN round({c}, 12) > -0.01 AND round({c}, 12) <= 0.01 THEN '3: Stable'
     WHEN round({c}, 12) > 0.01 AND round({c}, 12) <= 0.04 THEN '4: Slow Growth'
     WHEN round({c}, 12) > 0.04 AND round({c}, 12) <= 999999 THEN '5: Fast Growth' END"""

REVENUE_TREND_BANDS_SQL = PANEL_CTES + (
    "SELECT Txn_Growth_Bin, Rev_Growth_Bin, COUNT(*) AS Tags FROM ("
    f" SELECT {_GROWTH_BIN.format(c='Txn_Growth_Slope')} AS Txn_Growth_Bin,"
    f" {_GROWTH_BIN.format(c='Rev_Growth_Slope')} AS Rev_Growth_Bin FROM slopes) t GROUP BY ALL"
)

CUSTOMER_MONTH_DETAIL_SQL = PANEL_CTES + (
    "SELECT Tag_ID, First_Seen, Last_Seen, Txn_Count, Txn_Cost, Workday_Txn_Count, Workday_Txn_Cost, "
    "Peak_Txn_Count, Peak_Txn_Cost, Trip_Count, Trip_Cost, Workday_Trip_Count, Workday_Trip_Cost, "
    "Peak_Trip_Count, Peak_Trip_Cost, Vehicle_Type_x, Month, Month_Idx, First_Seen_Month, New_Cust_Flag, "
    "Vehicle_Type_y, Total_Txn, Months_Showed_Up, Total_Cost, Total_Peak_Txns, Total_Workday_Txns, "
    "Total_Trip_Count, Total_Trip_Cost, Total_Peak_Trips, Total_Workday_Trips, Avg_Txns, Perc_Peak, "
    "Avg_Monthly_Txn_Bin, Perc_Peak_Bin, Rank, Total_Month_Txn, Seasonality, Txn_Count_Adj, "
    "Total_Txn_Count_Adj, Perc_Txns, Perc_Rev, COALESCE(s.Rev_Growth_Slope, -999.0) AS Rev_Growth_Slope, "
    "COALESCE(s.Txn_Growth_Slope, -999.0) AS Txn_Growth_Slope FROM d2 LEFT JOIN slopes s USING (Tag_ID)"
)

RETENTION_LABELS_SQL = PANEL_CTES + (
    "SELECT Tag_ID, Vehicle_Type, Txn_Count_Future, Txn_Cost_Future, Retained FROM labelled"
)

RETENTION_BY_USAGE_BAND_SQL = PANEL_CTES + (
    "SELECT Avg_Monthly_Txn_Bin, COUNT(*) AS Customers, COUNT(*) FILTER (WHERE Retained = 'YES') AS Retained, "
    "COUNT(*) FILTER (WHERE Retained = 'YES') / COUNT(*) AS Retention_Rate FROM labelled GROUP BY ALL"
)

COHORT_RETENTION_SQL = PANEL_CTES + (
    "SELECT Cohort, COUNT(*) AS Customers, COUNT(*) FILTER (WHERE Retained = 'YES') AS Retained, "
    "COUNT(*) FILTER (WHERE Retained = 'YES') / COUNT(*) AS Retention_Rate FROM ("
    " SELECT l.*, CASE WHEN c.fsm < (SELECT MIN(Month) FROM months) THEN 'before' ELSE c.fsm END AS Cohort"
    " FROM labelled l LEFT JOIN (SELECT Tag_ID, MIN(First_Seen_Month) AS fsm FROM hist"
    " WHERE Tag_ID IS NOT NULL GROUP BY Tag_ID) c ON l.Tag_ID = c.Tag_ID) t GROUP BY ALL"
)

RETENTION_BY_ATTRIBUTE_SQL = PANEL_CTES + (
    "SELECT Attribute, Value, COUNT(*) AS Customers, COUNT(*) FILTER (WHERE Retained = 'YES') AS Retained, "
    "COUNT(*) FILTER (WHERE Retained = 'YES') / COUNT(*) AS Retention_Rate FROM ("
    " SELECT 'Avg_Monthly_Txn_Bin' AS Attribute, Avg_Monthly_Txn_Bin AS Value, Retained FROM labelled"
    " UNION ALL SELECT 'Perc_Peak_Bin', Perc_Peak_Bin, Retained FROM labelled"
    " UNION ALL SELECT 'Months_Showed_Up', CAST(Months_Showed_Up AS VARCHAR), Retained FROM labelled"
    " UNION ALL SELECT 'Vehicle_Type', Vehicle_Type, Retained FROM labelled"
    " UNION ALL SELECT 'Txn_Growth_Bin', Txn_Growth_Bin, Retained FROM labelled) t GROUP BY ALL"
)

CHURNED_CUSTOMERS_SQL = PANEL_CTES + (
    "SELECT b.Tag_ID, b.Vehicle_Type, b.Last_Month, b.Months_Showed_Up, b.Total_Txn, b.Total_Cost, "
    "b.Avg_Monthly_Txn_Bin, b.Txn_Growth_Bin FROM base b WHERE NOT EXISTS ("
    " SELECT 1 FROM fut f WHERE f.Tag_ID = b.Tag_ID AND f.Txn_Count > 0)"
)

REACTIVATED_CUSTOMERS_SQL = PANEL_CTES + (
    "SELECT b.Tag_ID, b.Vehicle_Type, b.Last_Active_Month, "
    "(SELECT CAST(SUM(f.Txn_Count) AS BIGINT) FROM fut f WHERE f.Tag_ID = b.Tag_ID) AS Future_Txns "
    "FROM summ b WHERE NOT EXISTS (SELECT 1 FROM rec r WHERE r.Tag_ID = b.Tag_ID AND r.Txn_Count > 0) "
    "AND EXISTS (SELECT 1 FROM fut f WHERE f.Tag_ID = b.Tag_ID AND f.Txn_Count > 0)"
)

REVENUE_AT_RISK_BY_BAND_SQL = PANEL_CTES + (
    "SELECT Avg_Monthly_Txn_Bin, COUNT(*) AS Pairs, COUNT(*) FILTER (WHERE churned) AS Churned_Pairs, "
    "COALESCE(SUM(Total_Cost) FILTER (WHERE churned), 0.0) AS Churned_History_Tolls, "
    "COALESCE(SUM(rt) FILTER (WHERE churned), 0.0) AS Churned_Recent_Tolls FROM ("
    " SELECT b.*, NOT EXISTS (SELECT 1 FROM fut f WHERE f.Tag_ID = b.Tag_ID AND f.Txn_Count > 0) AS churned,"
    " (SELECT CAST(SUM(r.Txn_Cost) AS DOUBLE) FROM rec r WHERE r.Tag_ID = b.Tag_ID"
    "  AND r.Vehicle_Type = b.Vehicle_Type) AS rt FROM bands b) t GROUP BY ALL"
)

MONTHLY_ACTIVITY_SQL = PANEL_CTES + (
    "SELECT Month, Month_Idx, COUNT(DISTINCT Tag_ID) AS Active_Tags, "
    "COUNT(DISTINCT CASE WHEN New_Cust_Flag = 'Brand New' THEN Tag_ID END) AS New_Tags, "
    "CAST(COALESCE(SUM(Txn_Count), 0) AS BIGINT) AS Txns, CAST(COALESCE(SUM(Trip_Count), 0) AS BIGINT) AS Trips, "
    "CAST(COALESCE(SUM(Txn_Cost), 0) AS DOUBLE) AS Tolls, "
    "CAST(SUM(Peak_Txn_Count) AS DOUBLE) / NULLIF(COALESCE(SUM(Txn_Count), 0), 0) AS Peak_Share "
    "FROM panel GROUP BY Month, Month_Idx"
)

NEW_CUSTOMER_COUNTS_SQL = PANEL_CTES + (
    "SELECT Month, Vehicle_Type, New_Cust_Flag, COUNT(*) AS Rows, COUNT(DISTINCT Tag_ID) AS Tags, "
    "CAST(COALESCE(SUM(Txn_Count), 0) AS BIGINT) AS Txns FROM panel GROUP BY ALL"
)

FIRST_ROWS_COUNT_SQL = None

SEGMENT_CATALOG_SQL = PANEL_CTES + (
    "SELECT Avg_Monthly_Txn_Bin, Perc_Peak_Bin, Months_Showed_Up, Vehicle_Type, Txn_Growth_Bin, "
    "CAST(row_number() OVER (ORDER BY Avg_Monthly_Txn_Bin NULLS LAST, Perc_Peak_Bin NULLS LAST, "
    "Months_Showed_Up NULLS LAST, Vehicle_Type NULLS LAST, Txn_Growth_Bin NULLS LAST) - 1 AS BIGINT) AS Seg_ID "
    "FROM (SELECT DISTINCT Avg_Monthly_Txn_Bin, Perc_Peak_Bin, Months_Showed_Up, Vehicle_Type, Txn_Growth_Bin "
    "FROM labelled) t"
)

REPEATED_TAG_MONTHS_SQL = PANEL_CTES.replace("WITH um AS", "WITH um0 AS (SELECT 1), um AS") + (
    "SELECT Tag_ID, Month, COUNT(*) AS Rows, COUNT(DISTINCT Vehicle_Type) AS Vehicle_Types, "
    "COUNT(DISTINCT (Tag_ID, source_file, First_Seen, Last_Seen, Txn_Count, Txn_Cost, Workday_Txn_Count, "
    "Workday_Txn_Cost, Peak_Txn_Count, Peak_Txn_Cost, Trip_Count, Trip_Cost, Workday_Trip_Count, "
    "Workday_Trip_Cost, Peak_Trip_Count, Peak_Trip_Cost, Vehicle_Type, Remarks, received_at)) = 1 AS Identical_Rows "
    "FROM um WHERE Tag_ID IS NOT NULL GROUP BY Tag_ID, Month HAVING COUNT(*) >= 2"
)

CUSTOMER_SURVIVAL_CURVES_SQL = PANEL_CTES + """
, active AS (
  SELECT Tag_ID, Month_Idx, N, sum(Txn_Count) AS txns, bool_or(New_Cust_Flag = 'Brand New') AS fresh
  FROM panel WHERE Tag_ID IS NOT NULL GROUP BY ALL HAVING sum(Txn_Count) > 0
), tags AS (
  SELECT Tag_ID, max(Month_Idx) - min(Month_Idx) + 1 AS Tenure, max(Month_Idx) < max(N) - 1 AS gone,
    arg_min(txns, Month_Idx) AS txns, CASE WHEN arg_min(fresh, Month_Idx) THEN 'Brand New' ELSE 'Existing' END AS Customer_Kind
  FROM active GROUP BY Tag_ID
), started AS (
  SELECT *, CASE WHEN txns <= 5 THEN '1: Very Low' WHEN txns <= 10 THEN '2: Low' WHEN txns <= 15 THEN '3: Medium'
    WHEN txns <= 25 THEN '4: High' WHEN txns <= 50 THEN '5: Very High' WHEN txns <= 10000 THEN '6: Ext High' END AS First_Usage_Bin
  FROM tags
), steps AS (
  SELECT Customer_Kind, First_Usage_Bin, unnest(range(1, longest + 1))::int AS Tenure
  FROM (SELECT Customer_Kind, First_Usage_Bin, max(Tenure) AS longest FROM started GROUP BY ALL)
), counted AS (
  SELECT s.Customer_Kind, s.First_Usage_Bin, s.Tenure, count(*) AS At_Risk, count(*) FILTER (c.gone AND c.Tenure = s.Tenure) AS Lost
  FROM steps s JOIN started c ON c.Customer_Kind = s.Customer_Kind AND c.First_Usage_Bin IS NOT DISTINCT FROM s.First_Usage_Bin AND c.Tenure >= s.Tenure
  GROUP BY ALL
)
SELECT *, product(1 - Lost / At_Risk) OVER (PARTITION BY Customer_Kind, First_Usage_Bin ORDER BY Tenure) AS Survival FROM counted
"""
