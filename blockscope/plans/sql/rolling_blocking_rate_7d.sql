-- Seven-day rolling blocking rate per country, application and measured day.
WITH d AS (
  SELECT country, application, date, CAST(date - DATE '1970-01-01' AS BIGINT) AS day,
    CAST(sum(CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS nb,
    CAST(sum(CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END) AS BIGINT) AS na
  FROM measurement_lake WHERE date IS NOT NULL GROUP BY country, application, date
), r AS (
  SELECT country, application, date,
    sum(nb) OVER w AS n_blocked_7d, sum(na) OVER w AS n_accessible_7d
  FROM d WINDOW w AS (PARTITION BY country, application ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT country, application, date, CAST(n_blocked_7d AS BIGINT) AS n_blocked_7d, CAST(n_accessible_7d AS BIGINT) AS n_accessible_7d,
  CAST(n_blocked_7d AS DOUBLE) / NULLIF(n_blocked_7d + n_accessible_7d, 0) AS blocking_rate_7d
FROM r
