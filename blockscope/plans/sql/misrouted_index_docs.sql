-- Documents whose index does not match the year of their own date.
WITH e AS (
  SELECT index, 'measurements-' || coalesce(substr(json_extract_string(doc, '$.date'), 1, 4), 'undated') AS expected_index FROM index_docs
)
SELECT index, expected_index, count(*) AS n FROM e WHERE index <> expected_index GROUP BY ALL
