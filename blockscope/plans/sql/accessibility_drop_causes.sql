-- Alerted drops in accessibility, split by network, resolver and platform.
WITH v AS (
  SELECT *, (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AS b,
    (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false)) AS ok
  FROM measurement_lake WHERE date IS NOT NULL
), m AS (
  SELECT *, CAST(b AS INT) AS nb, CAST(NOT b AS INT) AS na FROM v WHERE b OR ok
), a AS (
  SELECT * FROM (
    SELECT d.country, d.application, d.date, d.na * 1.0 / (d.na + d.nb) AS day_rate,
      (SELECT avg(m.na) FROM m WHERE m.country IS NOT DISTINCT FROM d.country AND m.application IS NOT DISTINCT FROM d.application AND m.date BETWEEN d.date - 28 AND d.date - 1) AS base,
      (SELECT count(*) FROM m WHERE m.country IS NOT DISTINCT FROM d.country AND m.application IS NOT DISTINCT FROM d.application AND m.date BETWEEN d.date - 28 AND d.date - 1) AS n_base
    FROM (SELECT country, application, date, sum(na) AS na, sum(nb) AS nb FROM m GROUP BY ALL HAVING count(*) >= 20) d
  ) WHERE n_base >= 50 AND base - day_rate >= 0.3
), s AS (
  SELECT country, application, date, nb, 'autonomous_system_number' AS dimension, autonomous_system_number AS value FROM m
  UNION ALL SELECT country, application, date, nb, 'resolver_network', resolver_network FROM m
  UNION ALL SELECT country, application, date, nb, 'platform', platform FROM m
), r AS (
  SELECT a.country, a.application, a.date, s.dimension, s.value, any_value(a.base) AS base,
    count(*) FILTER (s.date = a.date) AS n_verdicts, COALESCE(sum(nb) FILTER (s.date = a.date), 0) AS n_blocked, avg(nb) FILTER (s.date < a.date) AS usual
  FROM a JOIN s ON s.country IS NOT DISTINCT FROM a.country AND s.application IS NOT DISTINCT FROM a.application AND s.date BETWEEN a.date - 28 AND a.date
  GROUP BY ALL
)
SELECT country, application, date, dimension, value, n_verdicts, CAST(n_blocked AS BIGINT) AS n_blocked, COALESCE(usual, 1 - base) AS usual_rate,
  n_blocked - n_verdicts * COALESCE(usual, 1 - base) AS excess_blocked
FROM r WHERE n_verdicts > 0
