"""Reference SQL over the landed snapshots, in DuckDB dialect."""

SNAPSHOT_DATES_SQL = """
SELECT DISTINCT snapshot_date,
       CAST(snapshot_date + INTERVAL 1 DAY - INTERVAL 365 DAY AS DATE) AS start_date,
       CAST(snapshot_date - INTERVAL 1 DAY AS DATE) AS look_back_1,
       CAST(snapshot_date - INTERVAL 30 DAY AS DATE) AS look_back_30,
       strftime(snapshot_date, '%Y-%m-%d') AS "partition"
FROM landed_bars
"""

# Bars held by two or more snapshots whose close or volume differ, NaN as NULL.
RESTATEMENTS_SQL = """
WITH c AS (
  SELECT ticker, CAST(date AS DATE) AS date, snapshot_date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM landed_bars)
SELECT ticker, date, snapshots, closes FROM (
  SELECT ticker, date, count(DISTINCT snapshot_date) AS snapshots,
         count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS closes,
         count(DISTINCT volume) + max(CASE WHEN volume IS NULL THEN 1 ELSE 0 END) AS volumes
  FROM c GROUP BY ticker, date) g
WHERE snapshots >= 2 AND (closes > 1 OR volumes > 1)
"""

EXTRACT_RANGE_SQL = """
SELECT * FROM landed_bars
WHERE CAST(date AS DATE) >= DATE '2024-03-01' AND CAST(date AS DATE) < DATE '2024-09-01'
"""
