-- Autonomous systems reported under two or more operator names.
WITH p AS (
  SELECT autonomous_system_number, telecommunication_company, count(*) AS c FROM measurement_lake
  WHERE autonomous_system_number IS NOT NULL AND telecommunication_company IS NOT NULL GROUP BY ALL
)
SELECT autonomous_system_number, count(*) AS n_names,
  list(telecommunication_company ORDER BY CAST(encode(telecommunication_company) AS BLOB)) AS names, CAST(sum(c) AS BIGINT) AS n
FROM p GROUP BY autonomous_system_number HAVING count(*) >= 2
