-- Requests sent sooner after the previous one to the same domain than its delay allows.
WITH f AS (
  SELECT seq, source, run_id, split_part(url, '/', 3) AS domain, fetched_at
  FROM (SELECT DISTINCT ON (seq) * FROM page_archive ORDER BY seq)),
g AS (
  SELECT *, (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
               PARTITION BY source, run_id, domain ORDER BY fetched_at, seq))) / 1e6 AS gap_s
  FROM f)
SELECT g.seq, g.run_id, g.domain, g.gap_s, coalesce(h.delay_s, 3.0) AS delay_s,
       coalesce(h.delay_s, 3.0) - g.gap_s AS shortfall_s
FROM g LEFT JOIN host_delays h ON h.domain = g.domain
WHERE g.gap_s IS NOT NULL AND g.gap_s < coalesce(h.delay_s, 3.0)
