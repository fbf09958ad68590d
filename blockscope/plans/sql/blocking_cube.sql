-- Verdict counts and rates for every subset of year, country, application, network and platform.
WITH v AS (
  SELECT CAST(year(date) AS INT) AS year, *,
         COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false) AS b,
         COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false) AS a
  FROM measurement_lake
), g AS (
  SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                   CASE WHEN grouping(application) = 0 THEN 'application' END,
                   CASE WHEN grouping(autonomous_system_number) = 0 THEN 'network' END,
                   CASE WHEN grouping(platform) = 0 THEN 'platform' END) AS grouped_by,
         year, country, application, autonomous_system_number, telecommunication_company, platform,
         count(*) AS n, count(*) FILTER (WHERE b) AS n_blocked, count(*) FILTER (WHERE a AND NOT b) AS n_accessible,
         count(*) FILTER (WHERE NOT a AND NOT b) AS n_unknown
  FROM v GROUP BY CUBE (year, country, application, (autonomous_system_number, telecommunication_company), platform)
)
SELECT *, CAST(n_blocked AS DOUBLE) / NULLIF(n_blocked + n_accessible, 0) AS blocking_rate,
       CAST(n_accessible AS DOUBLE) / NULLIF(n_blocked + n_accessible, 0) AS accessibility_rate
FROM g
