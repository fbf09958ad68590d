-- Runs of consecutive blocked-heavy days per country and application.
WITH d AS (
  SELECT country, application, date, CAST(date - DATE '1970-01-01' AS BIGINT) AS day,
    CAST(sum(CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS nb,
    CAST(sum(CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END) AS BIGINT) AS na
  FROM measurement_lake WHERE date IS NOT NULL GROUP BY country, application, date
), h AS (
  SELECT *, day - row_number() OVER (PARTITION BY country, application ORDER BY day) AS island
  FROM d WHERE nb + na >= 1 AND CAST(nb AS DOUBLE) / (nb + na) >= 0.5
)
SELECT country, application, min(date) AS start_date, max(date) AS end_date,
  CAST(max(date) - min(date) + 1 AS INTEGER) AS days, CAST(sum(nb) AS BIGINT) AS n_blocked
FROM h GROUP BY country, application, island
