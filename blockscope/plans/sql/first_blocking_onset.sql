-- First day per country and application with >= 10 verdicts and blocking rate >= 0.5.
WITH d AS (
  SELECT country, application, date, CAST(date - DATE '1970-01-01' AS BIGINT) AS day,
    CAST(sum(CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS nb,
    CAST(sum(CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END) AS BIGINT) AS na
  FROM measurement_lake WHERE date IS NOT NULL GROUP BY country, application, date
), h AS (
  SELECT *, CAST(nb AS DOUBLE) / (nb + na) AS blocking_rate,
    row_number() OVER (PARTITION BY country, application ORDER BY date) AS k
  FROM d WHERE nb + na >= 10 AND CAST(nb AS DOUBLE) / (nb + na) >= 0.5
)
SELECT country, application, date AS onset_date, blocking_rate, nb + na AS n_verdicts FROM h WHERE k = 1
