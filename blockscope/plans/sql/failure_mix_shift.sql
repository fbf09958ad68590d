-- Indicator shares per application before and after 2024-01-01.
WITH c AS (
  SELECT application, CASE WHEN failure = 'dns_nxdomain_error' THEN 'dns_blocking' WHEN failure = 'connection_reset' THEN 'tcp_reset' WHEN failure = 'ssl_unknown_authority' THEN 'tls_interception' WHEN failure LIKE '%timeout%' OR failure LIKE '%refused%' THEN 'throttling_or_ip_filter' WHEN failure IS NOT NULL THEN 'other' END AS failure_class,
    sum(CASE WHEN date < DATE '2024-01-01' THEN 1 ELSE 0 END) AS n0,
    sum(CASE WHEN date >= DATE '2024-01-01' THEN 1 ELSE 0 END) AS n1
  FROM measurement_lake WHERE failure IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT application, failure_class,
    CAST(n0 AS DOUBLE) / NULLIF(sum(n0) OVER (PARTITION BY application), 0) AS share_before,
    CAST(n1 AS DOUBLE) / NULLIF(sum(n1) OVER (PARTITION BY application), 0) AS share_after
  FROM c
)
SELECT *, share_after - share_before AS delta FROM s
