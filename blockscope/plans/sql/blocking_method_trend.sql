-- DNS and TCP flag counts per year and application.
WITH m AS (
  SELECT CAST(date_trunc('year', date) AS DATE) AS period, application, 'dns' AS method, dns_blocking AS flag FROM measurement_lake WHERE date IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('year', date) AS DATE), application, 'tcp', tcp_blocking FROM measurement_lake WHERE date IS NOT NULL
)
SELECT period, application, method, count(flag) AS n_tested,
       CAST(sum(CASE WHEN flag = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS n_blocked,
       CAST(sum(CASE WHEN flag = 'true' THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(flag), 0) AS rate
FROM m GROUP BY ALL
