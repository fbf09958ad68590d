-- Accessibility per application before and after 2024-01-01.
WITH v AS (
  SELECT application, date < DATE '2024-01-01' AS before,
         CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END AS b, CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END AS a
  FROM measurement_lake WHERE date IS NOT NULL
), g AS (
  SELECT application,
    CAST(sum(CASE WHEN before THEN 1 ELSE 0 END) AS BIGINT) AS n_before,
    CAST(sum(CASE WHEN NOT before THEN 1 ELSE 0 END) AS BIGINT) AS n_after,
    CAST(sum(CASE WHEN before THEN a ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN before THEN a + b ELSE 0 END), 0) AS rate_before,
    CAST(sum(CASE WHEN NOT before THEN a ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN NOT before THEN a + b ELSE 0 END), 0) AS rate_after
  FROM v GROUP BY application
)
SELECT *, rate_after - rate_before AS delta FROM g
