-- Country x year blocking rates, all apps pooled.
WITH v AS (SELECT country, year(date) AS y, CASE WHEN (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) THEN 1 ELSE 0 END AS b, CASE WHEN (NOT (COALESCE(status = 'blocked', false) OR failure IS NOT NULL OR COALESCE(dns_blocking = 'true', false) OR COALESCE(tcp_blocking = 'true', false)) AND (COALESCE(status = 'ok', false) OR COALESCE(dns_blocking = 'false', false) OR COALESCE(tcp_blocking = 'false', false))) THEN 1 ELSE 0 END AS a FROM measurement_lake WHERE date IS NOT NULL)
SELECT country
  , CAST(sum(CASE WHEN y = 2019 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2019 THEN a + b ELSE 0 END), 0) AS y2019
  , CAST(sum(CASE WHEN y = 2020 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2020 THEN a + b ELSE 0 END), 0) AS y2020
  , CAST(sum(CASE WHEN y = 2021 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2021 THEN a + b ELSE 0 END), 0) AS y2021
  , CAST(sum(CASE WHEN y = 2022 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2022 THEN a + b ELSE 0 END), 0) AS y2022
  , CAST(sum(CASE WHEN y = 2023 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2023 THEN a + b ELSE 0 END), 0) AS y2023
  , CAST(sum(CASE WHEN y = 2024 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2024 THEN a + b ELSE 0 END), 0) AS y2024
  , CAST(sum(CASE WHEN y = 2025 THEN b ELSE 0 END) AS DOUBLE) / NULLIF(sum(CASE WHEN y = 2025 THEN a + b ELSE 0 END), 0) AS y2025
FROM v GROUP BY country
