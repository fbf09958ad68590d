-- Listed app objects that no load has taken yet.
SELECT path, size, last_modified FROM object_listing
WHERE path LIKE '%.jsonl.gz'
  AND regexp_extract(path, 'raw/[0-9]{8}/[^/]*/[^/]*/([^/]*)/', 1) IN ('whatsapp', 'telegram', 'signal', 'facebookmessenger')
  AND path NOT IN (SELECT path FROM loaded_files)
