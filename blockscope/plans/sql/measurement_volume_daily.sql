-- Rows, reporting countries and networks per date and application.
SELECT date, application, count(*) AS n, count(DISTINCT country) AS n_countries,
  count(DISTINCT autonomous_system_number) AS n_networks
FROM measurement_lake GROUP BY date, application
