-- Distinct networks and operators per month and country.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, country, count(*) AS n,
  count(DISTINCT autonomous_system_number) AS n_asns, count(DISTINCT telecommunication_company) AS n_operators
FROM measurement_lake WHERE date IS NOT NULL GROUP BY ALL
