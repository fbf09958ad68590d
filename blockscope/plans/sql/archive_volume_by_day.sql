-- Objects, empty objects and bytes per archive day and test directory.
SELECT strptime(regexp_extract(path, 'raw/([0-9]{8})/', 1), '%Y%m%d')::DATE AS day,
  nullif(regexp_extract(path, 'raw/[0-9]{8}/[^/]*/[^/]*/([^/]*)/', 1), '') AS test_dir,
  count(*) AS n_objects, CAST(sum(CASE WHEN size = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_empty, CAST(sum(size) AS BIGINT) AS total_bytes
FROM object_listing WHERE path LIKE '%.jsonl.gz' GROUP BY ALL
