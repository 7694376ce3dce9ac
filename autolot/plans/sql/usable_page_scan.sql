-- Latest successful fetch per run and URL.
SELECT run_id, url, seq, fetched_at, octet_length(body) AS n_bytes
FROM (SELECT DISTINCT ON (seq) * FROM page_archive ORDER BY seq)
WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, seq DESC) = 1
