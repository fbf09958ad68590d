-- Rows and distinct networks per country and application (exact; the estimate must fall within 5%).
SELECT country, application, count(*) AS n, count(DISTINCT autonomous_system_number) AS n_networks_est
FROM measurement_lake GROUP BY ALL
