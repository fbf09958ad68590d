-- Objects with lines but no listing entry, and listed objects without lines.
SELECT DISTINCT path, 'unlisted' AS kind, CAST(NULL AS BIGINT) AS size FROM archive_lines
WHERE path NOT IN (SELECT path FROM object_listing)
UNION ALL
SELECT path, 'no_content', size FROM object_listing
WHERE path LIKE '%.jsonl.gz'
  AND regexp_extract(path, 'raw/[0-9]{8}/[^/]*/[^/]*/([^/]*)/', 1) IN ('whatsapp', 'telegram', 'facebookmessenger', 'webconnectivity', 'signal')
  AND path NOT IN (SELECT path FROM archive_lines)
