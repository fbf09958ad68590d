-- Indicator counts and shares among failed rows per country and application.
WITH c AS (SELECT country, application, CASE WHEN failure = 'dns_nxdomain_error' THEN 'dns_blocking' WHEN failure = 'connection_reset' THEN 'tcp_reset' WHEN failure = 'ssl_unknown_authority' THEN 'tls_interception' WHEN failure LIKE '%timeout%' OR failure LIKE '%refused%' THEN 'throttling_or_ip_filter' WHEN failure IS NOT NULL THEN 'other' END AS failure_class, count(*) AS n FROM measurement_lake WHERE failure IS NOT NULL GROUP BY ALL)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY country, application) AS share FROM c
