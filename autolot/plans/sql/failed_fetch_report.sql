-- URLs whose latest attempt finally failed, with the cause.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT ON (seq) seq, source, run_id, url, fetched_at, status, error, retry_times
                 FROM page_archive ORDER BY seq)
  QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, seq DESC) = 1)
SELECT source, run_id, url, seq, status,
       CASE WHEN status IS NULL THEN error ELSE 'HTTP ' || status::VARCHAR END AS cause
FROM latest
WHERE (status IS NULL OR status NOT BETWEEN 200 AND 299)
  AND NOT coalesce((status IN (429, 500, 502, 503, 504, 522, 524)
                    OR (status IS NULL AND error IS NOT NULL)) AND retry_times < 4, false)
