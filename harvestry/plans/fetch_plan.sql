WITH free AS (
  SELECT * FROM frontier
  WHERE next_fetch_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
    AND url NOT IN (SELECT url FROM leases
                    WHERE released_at IS NULL OR released_at > TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 30 SECOND)),
hosts AS (SELECT host FROM free GROUP BY host ORDER BY min(next_fetch_at), host LIMIT 250),
ranked AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY next_fetch_at, url) AS rank
           FROM free WHERE host IN (SELECT host FROM hosts))
SELECT url, host, shop_id, next_fetch_at, rank, TIMESTAMPTZ '2026-03-09 00:00:00+00' + (rank - 1) * INTERVAL 10 SECOND AS slot_at
FROM ranked WHERE rank <= 4
