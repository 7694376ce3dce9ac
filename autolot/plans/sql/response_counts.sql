-- Responses per source, domain and status, each stored fetch counted once.
SELECT source, split_part(url, '/', 3) AS domain, status, count(*) AS n
FROM (SELECT DISTINCT seq, source, url, status FROM page_archive)
WHERE status IS NOT NULL
GROUP BY ALL
