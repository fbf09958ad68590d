-- Runs of unmeasured days between a country and application's first and last measured day.
WITH d AS (SELECT DISTINCT country, application, date FROM measurement_lake WHERE date IS NOT NULL),
p AS (SELECT *, lag(date) OVER (PARTITION BY country, application ORDER BY date) AS prev FROM d)
SELECT country, application, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
  CAST(date - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE date - prev > 1
