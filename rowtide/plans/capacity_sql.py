"""DuckDB reference queries for the plans in ``capacity`` that produce exact results."""

from rowtide.plans.dataset_sql import CHANGES, floor_to

DAILY_TABLE_GROWTH = f"""
WITH {CHANGES}, dated AS (
  SELECT *, make_timestamp(1000 * __source_ts_ms)::DATE AS change_date FROM changes WHERE __source_ts_ms IS NOT NULL
), days AS (
  SELECT change_date, count(*) FILTER (__op = 'r') AS snapshots, count(*) FILTER (__op = 'c') AS inserts,
         count(*) FILTER (__op = 'u') AS updates, count(*) FILTER (__op = 'd') AS deletes,
         count(*) FILTER (__op IS NULL OR __op NOT IN ('r', 'c', 'u', 'd')) AS others
  FROM dated GROUP BY ALL
), states AS (
  SELECT days.change_date, id, arg_max(__op IS DISTINCT FROM 'd', __lsn) AS alive
  FROM days JOIN dated ON dated.change_date <= days.change_date GROUP BY ALL
)
SELECT days.*, count(*) FILTER (alive) AS live_rows FROM days JOIN states USING (change_date) GROUP BY ALL"""

CHANGELOG_SILENCES = """
WITH moments AS (
  SELECT __source_ts_ms AS ts, min(__lsn) AS low, max(__lsn) AS high
  FROM customer_changelog WHERE __op IN ('c', 'u', 'd') AND __source_ts_ms IS NOT NULL GROUP BY ALL
)
SELECT lag(ts) OVER w AS from_ts_ms, ts AS to_ts_ms, ts - lag(ts) OVER w AS silence_ms,
       lag(high) OVER w AS lsn_before, low AS lsn_after
FROM moments WINDOW w AS (ORDER BY ts) QUALIFY silence_ms > 900000"""

CHANGE_VOLUME_ANOMALIES = f"""
WITH busy AS (
  SELECT {floor_to("__source_ts_ms", 3_600_000)} AS hour_start_ms, count(DISTINCT (id, __lsn)) AS n
  FROM customer_changelog WHERE __op IN ('c', 'u', 'd') AND id IS NOT NULL AND __lsn IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT hour_start_ms, coalesce(n, 0) AS volume,
         median(coalesce(n, 0)) OVER (PARTITION BY hour_start_ms % 86400000) AS expected
  FROM range(1704067200000, 1706486400000, 3600000) AS calendar(hour_start_ms) LEFT JOIN busy USING (hour_start_ms)
)
SELECT *, median(abs(volume - expected)) OVER (PARTITION BY hour_start_ms % 86400000) AS spread,
       CASE WHEN volume - expected > 5 * greatest(spread, 1) THEN 'high'
            WHEN expected - volume > 5 * greatest(spread, 1) THEN 'low' ELSE 'normal' END AS verdict
FROM hours"""
