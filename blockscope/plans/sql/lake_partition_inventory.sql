-- Rows and distinct source objects per lake partition.
SELECT date, country, application, count(*) AS n_rows, count(DISTINCT source_file) AS n_sources
FROM measurement_lake GROUP BY ALL
