-- Change in accessibility after 2024-01-01 per application, split over countries into changed rates and changed shares.
WITH v AS (
  SELECT *, (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AS b,
    (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false)) AS ok
  FROM measurement_lake WHERE date IS NOT NULL
), m AS (
  SELECT *, CAST(b AS INT) AS nb, CAST(NOT b AS INT) AS na FROM v WHERE b OR ok
), g AS (
  SELECT application, country, count(*) FILTER (date < DATE '2024-01-01') AS n_before, count(*) FILTER (date >= DATE '2024-01-01') AS n_after,
    avg(na) FILTER (date < DATE '2024-01-01') AS rate_before, avg(na) FILTER (date >= DATE '2024-01-01') AS rate_after
  FROM m GROUP BY application, country
), t AS (
  SELECT application, count(*) FILTER (date < DATE '2024-01-01') AS v0, count(*) FILTER (date >= DATE '2024-01-01') AS v1,
    (avg(na) FILTER (date < DATE '2024-01-01') + avg(na) FILTER (date >= DATE '2024-01-01')) / 2 AS middle
  FROM m GROUP BY application
), j AS (
  SELECT g.*, middle, n_before / v0 AS s0, n_after / v1 AS s1, COALESCE(rate_before, rate_after) AS r0, COALESCE(rate_after, rate_before) AS r1
  FROM g JOIN t ON g.application IS NOT DISTINCT FROM t.application WHERE v0 > 0 AND v1 > 0
)
SELECT application, country, n_before, n_after, rate_before, rate_after, (s0 + s1) / 2 * (r1 - r0) AS rate_effect, (s1 - s0) * ((r0 + r1) / 2 - middle) AS mix_effect FROM j
