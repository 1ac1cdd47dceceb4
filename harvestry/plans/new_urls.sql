WITH d AS (SELECT DISTINCT ON (seq) * FROM status_updates WHERE status = 'DISCOVERED'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY event_time, depth NULLS LAST, seq) AS rn
  FROM d WHERE url NOT IN (SELECT url FROM frontier))
SELECT url, seq, shop_id, event_time, depth FROM ranked WHERE rn = 1
