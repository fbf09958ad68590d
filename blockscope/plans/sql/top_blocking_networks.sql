-- Ten networks with the highest blocking rate per country (>= 30 verdicts).
WITH g AS (
  SELECT country, autonomous_system_number,
    CAST(sum(CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END) AS BIGINT) AS n_blocked,
    CAST(sum(CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END) AS BIGINT) AS n_accessible
  FROM measurement_lake WHERE autonomous_system_number IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(n_blocked AS DOUBLE) / (n_blocked + n_accessible) AS blocking_rate FROM g WHERE n_blocked + n_accessible >= 30
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY blocking_rate DESC, n_blocked DESC, autonomous_system_number) AS INTEGER) AS rank FROM r
)
SELECT country, autonomous_system_number, rank, blocking_rate, n_blocked, n_accessible FROM k WHERE rank <= 10
