-- Texts of non-empty raw lines that occur more than once.
SELECT sha256(line) AS line_sha256, count(*) AS n_copies, count(DISTINCT path) AS n_objects
FROM archive_lines WHERE length(line) > 0 GROUP BY line HAVING count(*) >= 2
