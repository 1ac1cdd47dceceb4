SELECT host, count(*) AS due_urls, min(next_fetch_at) AS oldest_due_at,
       (epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(min(next_fetch_at))) / 1000000.0 AS waiting_s
FROM frontier
WHERE next_fetch_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
GROUP BY host
