-- Lake source objects that are no longer listed (paths compared relative to the archive root).
SELECT source_file, count(*) AS n_rows FROM measurement_lake
WHERE source_file NOT IN (SELECT regexp_extract(path, '(raw/[0-9]{8}/.*)$', 1) FROM object_listing)
GROUP BY source_file
