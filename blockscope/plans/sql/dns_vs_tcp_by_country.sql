-- DNS and TCP flag counts per country and application.
WITH m AS (
  SELECT country, application, 'dns' AS method, dns_blocking AS flag FROM measurement_lake
  UNION ALL
  SELECT country, application, 'tcp', tcp_blocking FROM measurement_lake
)
SELECT country, application, method, count(flag) AS n_tested,
       CAST(sum(CASE WHEN flag = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS n_blocked,
       CAST(sum(CASE WHEN flag = 'true' THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(flag), 0) AS rate
FROM m GROUP BY ALL
