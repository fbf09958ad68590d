-- Networks with at least 10 verdicts in a year, and how many of them block at least half the time, per country and app.
WITH v AS (
  SELECT year(date) AS year, country, application, autonomous_system_number,
         (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AS blocked,
         (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false)) AS fine
  FROM measurement_lake
  WHERE date IS NOT NULL AND autonomous_system_number IS NOT NULL
), networks AS (
  SELECT year, country, application, autonomous_system_number, avg(CAST(blocked AS INT)) AS share
  FROM v WHERE blocked OR fine
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT CAST(year AS INT) AS year, country, application, count(*) AS n_networks,
       count(*) FILTER (share >= 0.5) AS n_blocking, count(*) FILTER (share >= 0.5) / count(*) AS reach
FROM networks GROUP BY year, country, application
