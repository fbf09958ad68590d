-- Verdict counts and rates per (period, application).
WITH v AS (
  SELECT *, CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END AS b, CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END AS a
  FROM measurement_lake WHERE date IS NOT NULL
), g AS (
  SELECT date AS period, application, count(*) AS n, CAST(sum(b) AS BIGINT) AS n_blocked, CAST(sum(a) AS BIGINT) AS n_accessible,
         CAST(count(*) - sum(b) - sum(a) AS BIGINT) AS n_unknown
  FROM v GROUP BY ALL
)
SELECT *, CAST(n_blocked AS DOUBLE) / NULLIF(n_blocked + n_accessible, 0) AS blocking_rate,
       CAST(n_accessible AS DOUBLE) / NULLIF(n_blocked + n_accessible, 0) AS accessibility_rate
FROM g
