-- Documents and UTF-8 bytes per index.
SELECT index, count(*) AS n_docs, CAST(sum(octet_length(encode(doc))) AS BIGINT) AS doc_bytes FROM index_docs GROUP BY index
