-- Latest measured day per country and application, with blocking rates on it and over 7 and 30 days.
WITH d AS (
  SELECT country, application, date,
    CAST(sum(CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS nb,
    CAST(sum(CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) OR (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS nv
  FROM measurement_lake WHERE date IS NOT NULL GROUP BY country, application, date
), l AS (
  SELECT country, application, max(date) AS last_date FROM d GROUP BY country, application
), w AS (
  SELECT l.country, l.application, l.last_date,
    CAST(sum(CASE WHEN d.date = l.last_date THEN nb ELSE 0 END) AS BIGINT) AS b1,
    CAST(sum(CASE WHEN d.date = l.last_date THEN nv ELSE 0 END) AS BIGINT) AS n_verdicts_day,
    CAST(sum(CASE WHEN d.date > l.last_date - 7 THEN nb ELSE 0 END) AS BIGINT) AS b7,
    CAST(sum(CASE WHEN d.date > l.last_date - 7 THEN nv ELSE 0 END) AS BIGINT) AS n_verdicts_7d,
    CAST(sum(CASE WHEN d.date > l.last_date - 30 THEN nb ELSE 0 END) AS BIGINT) AS b30,
    CAST(sum(CASE WHEN d.date > l.last_date - 30 THEN nv ELSE 0 END) AS BIGINT) AS n_verdicts_30d
  FROM d JOIN l ON d.country IS NOT DISTINCT FROM l.country AND d.application IS NOT DISTINCT FROM l.application
  GROUP BY l.country, l.application, l.last_date
)
SELECT country, application, last_date,
  CAST(b1 AS DOUBLE) / NULLIF(n_verdicts_day, 0) AS blocking_rate_day, n_verdicts_day,
  CAST(b7 AS DOUBLE) / NULLIF(n_verdicts_7d, 0) AS blocking_rate_7d, n_verdicts_7d,
  CAST(b30 AS DOUBLE) / NULLIF(n_verdicts_30d, 0) AS blocking_rate_30d, n_verdicts_30d
FROM w
