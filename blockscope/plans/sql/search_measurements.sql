-- Newest signal rows from IR dated 2022-01-01 to 2025-12-31, first 100.
SELECT * FROM measurement_lake
WHERE country = 'IR' AND application = 'signal' AND date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
ORDER BY date DESC, platform NULLS FIRST, autonomous_system_number NULLS FIRST, country NULLS FIRST,
  telecommunication_company NULLS FIRST, resolver_network NULLS FIRST, application NULLS FIRST, status NULLS FIRST,
  failure NULLS FIRST, dns_blocking NULLS FIRST, tcp_blocking NULLS FIRST, source_file NULLS FIRST
LIMIT 100
