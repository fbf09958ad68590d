-- Groups of identical documents appended without an id, per index.
WITH g AS (SELECT index, doc, count(*) AS c FROM index_docs WHERE doc_id IS NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT index, count(*) AS n_groups, CAST(sum(c - 1) AS BIGINT) AS n_surplus FROM g GROUP BY index
