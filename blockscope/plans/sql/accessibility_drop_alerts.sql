-- Days whose accessibility falls 0.3 or more below the previous 28 days.
WITH d AS (
  SELECT country, application, date, CAST(date - DATE '1970-01-01' AS BIGINT) AS day,
    CAST(sum(CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS nb,
    CAST(sum(CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END) AS BIGINT) AS na
  FROM measurement_lake WHERE date IS NOT NULL GROUP BY country, application, date
), w AS (
  SELECT *, sum(na) OVER b AS ba, sum(na + nb) OVER b AS bv
  FROM d WINDOW b AS (PARTITION BY country, application ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
), r AS (
  SELECT country, application, date, CAST(na AS DOUBLE) / (na + nb) AS day_rate, CAST(ba AS DOUBLE) / bv AS baseline_rate
  FROM w WHERE na + nb >= 20 AND bv >= 50
)
SELECT *, baseline_rate - day_rate AS drop FROM r WHERE baseline_rate - day_rate >= 0.3
