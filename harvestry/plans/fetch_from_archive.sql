WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rn
                 FROM responses) WHERE rn = 1)
SELECT f.url, f.host, c.capture_id, c.http_status, c.content_type, c.location, c.fetched_at
FROM frontier f LEFT JOIN cur c USING (url)
WHERE f.next_fetch_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
