"""Reference SQL (DuckDB) of the jobs over toll transactions."""

from tagflow.config import USAGE_COLUMNS
from tagflow.jobs.retention_sql import PANEL_CTES

USAGE_EXTRACT_BUILD_SQL = """
WITH reads AS (
  SELECT *, make_timestamp(epoch_us(read_at)) AS u FROM toll_transactions
), timed AS (
  SELECT *, strftime(u, '%Y%m') AS Month, hour(u) IN (6, 7, 8, 15, 16, 17) AS peak, isodow(u) <= 5 AS workday FROM reads
), marked AS (
  SELECT *, coalesce(Tag_ID, '0000000000000') = '0000000000000'
    OR coalesce(u - lag(u) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM timed WINDOW w AS (PARTITION BY Tag_ID, Vehicle_Type, Month ORDER BY u, txn_id)
), numbered AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY Tag_ID, Vehicle_Type, Month ORDER BY u, txn_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
), trips AS (
  SELECT Tag_ID, Vehicle_Type, Month, trip, first(peak ORDER BY u, txn_id) AS peak,
    first(workday ORDER BY u, txn_id) AS workday, coalesce(sum(toll), 0) AS toll
  FROM numbered GROUP BY ALL
), by_trip AS (
  SELECT Tag_ID, Vehicle_Type, Month, count(*) AS n, sum(toll) AS c,
    count(*) FILTER (workday) AS wn, coalesce(sum(toll) FILTER (workday), 0) AS wc,
    count(*) FILTER (peak) AS pn, coalesce(sum(toll) FILTER (peak), 0) AS pc
  FROM trips GROUP BY ALL
), by_read AS (
  SELECT Tag_ID, Vehicle_Type, Month, max(u) AS last_read, count(*) AS n, coalesce(sum(toll), 0) AS c,
    count(*) FILTER (workday) AS wn, coalesce(sum(toll) FILTER (workday), 0) AS wc,
    count(*) FILTER (peak) AS pn, coalesce(sum(toll) FILTER (peak), 0) AS pc
  FROM timed GROUP BY ALL
), firsts AS (
  SELECT Tag_ID, min(u) AS first_read FROM reads GROUP BY Tag_ID
)
SELECT r.Month, r.Tag_ID, strftime(first_read, '%Y-%m-%d %H:%M:%S') AS First_Seen,
  strftime(last_read, '%Y-%m-%d %H:%M:%S') AS Last_Seen,
  r.n AS Txn_Count, r.c::decimal(18, 2) AS Txn_Cost,
  r.wn AS Workday_Txn_Count, r.wc::decimal(18, 2) AS Workday_Txn_Cost,
  r.pn AS Peak_Txn_Count, r.pc::decimal(18, 2) AS Peak_Txn_Cost,
  t.n AS Trip_Count, t.c::decimal(18, 2) AS Trip_Cost,
  t.wn AS Workday_Trip_Count, t.wc::decimal(18, 2) AS Workday_Trip_Cost,
  t.pn AS Peak_Trip_Count, t.pc::decimal(18, 2) AS Peak_Trip_Cost, r.Vehicle_Type
FROM by_read r
JOIN by_trip t ON r.Tag_ID IS NOT DISTINCT FROM t.Tag_ID AND r.Vehicle_Type IS NOT DISTINCT FROM t.Vehicle_Type AND r.Month = t.Month
JOIN firsts f ON r.Tag_ID IS NOT DISTINCT FROM f.Tag_ID
"""

PLACEHOLDER_TAG_RESOLUTION_SQL = """
WITH reads AS (
  SELECT *, strftime(make_timestamp(epoch_us(read_at)), '%Y%m') AS Month,
    hour(make_timestamp(epoch_us(read_at)))::int AS Hour
  FROM toll_transactions
), unassigned AS (
  SELECT Month, plaza_id, Hour, count(*) AS n, coalesce(sum(toll), 0)::double AS tolls
  FROM reads WHERE Tag_ID = '0000000000000' GROUP BY ALL
), known AS (
  SELECT Month, plaza_id, Hour, Vehicle_Type, count(*) AS n
  FROM reads WHERE Tag_ID <> '0000000000000' AND Vehicle_Type IS NOT NULL GROUP BY ALL
), cells AS (
  SELECT Month, plaza_id, Hour, sum(n)::bigint AS n FROM known GROUP BY ALL
)
SELECT Month, plaza_id, Hour, Vehicle_Type, coalesce(k.n, 0) AS Known_Txns,
  coalesce(u.n, 0) * coalesce(k.n / c.n, 1.0) AS Attributed_Txns,
  coalesce(u.tolls, 0) * coalesce(k.n / c.n, 1.0) AS Attributed_Tolls,
  coalesce(u.n, 0) / (coalesce(u.n, 0) + coalesce(c.n, 0)) AS Placeholder_Share
FROM unassigned u FULL JOIN known k USING (Month, plaza_id, Hour) LEFT JOIN cells c USING (Month, plaza_id, Hour)
"""

PLAZA_ROUTE_TIMES_SQL = """
WITH timed AS (
  SELECT *, make_timestamp(epoch_us(read_at)) AS u FROM toll_transactions WHERE Tag_ID <> '0000000000000'
), marked AS (
  SELECT *, strftime(u, '%Y%m') AS Month, hour(u) IN (6, 7, 8, 15, 16, 17) AS peak,
    coalesce(u - lag(u) OVER (PARTITION BY Tag_ID, Vehicle_Type, strftime(u, '%Y%m') ORDER BY u, txn_id) > INTERVAL 30 MINUTE, true) AS starts
  FROM timed
), numbered AS (
  SELECT *, sum(starts::int) OVER (PARTITION BY Tag_ID, Vehicle_Type, Month ORDER BY u, txn_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM marked
), trips AS (
  SELECT Month, Tag_ID, first(plaza_id ORDER BY u, txn_id) AS Entry_Plaza, last(plaza_id ORDER BY u, txn_id) AS Exit_Plaza,
    first(peak ORDER BY u, txn_id) AS At_Peak, sum(toll) AS toll, (epoch_us(max(u)) - epoch_us(min(u))) / 60000000 AS minutes
  FROM numbered GROUP BY Tag_ID, Vehicle_Type, Month, trip
)
SELECT Month, Entry_Plaza, Exit_Plaza, At_Peak, count(*) AS Trips, count(DISTINCT Tag_ID) AS Tags,
  coalesce(sum(toll), 0)::decimal(18, 2) AS Trip_Cost,
  quantile_disc(minutes, 0.5) AS Median_Minutes, quantile_disc(minutes, 0.9) AS P90_Minutes
FROM trips GROUP BY ALL
"""

TOLL_REVENUE_RECONCILIATION_SQL = PANEL_CTES + """
, numbered AS (
  SELECT Tag_ID, Month, Vehicle_Type, Txn_Cost, row_number() OVER (PARTITION BY ALL_COLUMNS) AS copy FROM um
), best AS (
  SELECT * FROM usage_restatements
  QUALIFY row_number() OVER (PARTITION BY Tag_ID, Month, Vehicle_Type ORDER BY received_at DESC, restatement_id DESC) = 1
), usage AS (
  SELECT n.Tag_ID, n.Month, sum(n.Txn_Cost) AS delivered, sum(n.Txn_Cost) FILTER (copy > 1) AS repeated,
    sum(coalesce(b.Txn_Cost, n.Txn_Cost)) FILTER (copy = 1) AS corrected, sum(n.Txn_Cost) FILTER (copy = 1) AS single
  FROM numbered n LEFT JOIN best b ON n.Tag_ID = b.Tag_ID AND n.Month = b.Month AND n.Vehicle_Type = b.Vehicle_Type
  GROUP BY ALL
), reads AS (
  SELECT Tag_ID, strftime(make_timestamp(epoch_us(read_at)), '%Y%m') AS Month, sum(toll) AS tolls FROM toll_transactions GROUP BY ALL
), both_sides AS (
  SELECT Tag_ID, Month, coalesce(delivered, 0) AS d, coalesce(repeated, 0) AS r,
    coalesce(corrected, 0) - coalesce(single, 0) AS c, coalesce(tolls, 0) AS t
  FROM usage FULL JOIN reads USING (Tag_ID, Month)
)
SELECT Tag_ID, Month, d::decimal(18, 2) AS Delivered_Tolls, r::decimal(18, 2) AS Repeated_Tolls, c::decimal(18, 2) AS Correction_Tolls,
  t::decimal(18, 2) AS Read_Tolls, (t - (d - r + c))::decimal(18, 2) AS Gap
FROM both_sides WHERE Tag_ID IN (SELECT Tag_ID FROM toll_transactions)
""".replace("ALL_COLUMNS", ", ".join((*USAGE_COLUMNS, "source_file", "Remarks", "received_at")))
