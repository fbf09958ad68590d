-- Share of rows from each platform per country.
WITH c AS (SELECT country, platform, count(*) AS n FROM measurement_lake GROUP BY ALL)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY country) AS share FROM c
