-- Country x app blocking rates.
WITH v AS (
  SELECT country, application, CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END AS b, CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END AS a
  FROM measurement_lake WHERE application IN ('whatsapp', 'telegram', 'signal', 'facebook_messenger')
)
SELECT country,
  CAST(sum(CASE WHEN application = 'whatsapp' THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN application = 'whatsapp' THEN a + b ELSE 0 END), 0) AS whatsapp,
  CAST(sum(CASE WHEN application = 'telegram' THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN application = 'telegram' THEN a + b ELSE 0 END), 0) AS telegram,
  CAST(sum(CASE WHEN application = 'signal' THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN application = 'signal' THEN a + b ELSE 0 END), 0) AS signal,
  CAST(sum(CASE WHEN application = 'facebook_messenger' THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN application = 'facebook_messenger' THEN a + b ELSE 0 END), 0) AS facebook_messenger
FROM v GROUP BY country
