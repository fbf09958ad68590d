-- Peak year, active and total years of each method per application.
WITH t AS (
WITH m AS (
  SELECT CAST(date_trunc('year', date) AS DATE) AS period, application, 'dns' AS method, dns_blocking AS flag FROM measurement_lake WHERE date IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('year', date) AS DATE), application, 'tcp', tcp_blocking FROM measurement_lake WHERE date IS NOT NULL
)
SELECT period, application, method, count(flag) AS n_tested,
       CAST(sum(CASE WHEN flag = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS n_blocked,
       CAST(sum(CASE WHEN flag = 'true' THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(flag), 0) AS rate
FROM m GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY application, method ORDER BY n_blocked DESC, period) AS k FROM t)
SELECT application, method, max(CASE WHEN k = 1 THEN period END) AS peak_period, max(CASE WHEN k = 1 THEN n_blocked END) AS peak_n,
  CAST(sum(CASE WHEN n_blocked > 0 THEN 1 ELSE 0 END) AS BIGINT) AS active_periods, count(*) AS periods
FROM r GROUP BY application, method
