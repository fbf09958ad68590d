-- Every lake row with the censorship indicator its failure suggests.
SELECT *, CASE WHEN failure = 'dns_nxdomain_error' THEN 'dns_blocking' WHEN failure = 'connection_reset' THEN 'tcp_reset' WHEN failure = 'ssl_unknown_authority' THEN 'tls_interception' WHEN failure LIKE '%timeout%' OR failure LIKE '%refused%' THEN 'throttling_or_ip_filter' WHEN failure IS NOT NULL THEN 'other' END AS failure_class FROM measurement_lake
