WITH finished AS (
  SELECT shop_id FROM frontier
  WHERE shop_id IS NOT NULL
  GROUP BY shop_id
  HAVING count(*) FILTER (WHERE status = 'DISCOVERED') = 0)
SELECT shop_id, 'crawl' AS exchange, 'doneMessagesToMatch' AS routing_key,
       'application/json' AS content_type, true AS persistent,
       '{"shopName":' || shop_id || ',"finishedDate":"2026-03-09T00:00:00.000Z"}' AS body
FROM finished
WHERE shop_id NOT IN (SELECT shop_id FROM notified)
