-- URLs whose latest attempt failed in a retryable way with retries left.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT ON (seq) seq, run_id, url, fetched_at, status, error, retry_times
                 FROM page_archive ORDER BY seq)
  QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, seq DESC) = 1)
SELECT run_id, url, seq, status, error, retry_times,
       least(pow(2, retry_times), 120.0) AS backoff_min_s,
       least(pow(2, retry_times) + 5, 120.0) AS backoff_max_s
FROM latest
WHERE (status IN (429, 500, 502, 503, 504, 522, 524) OR (status IS NULL AND error IS NOT NULL))
  AND retry_times < 4
