SELECT shop_id FROM frontier
WHERE shop_id IS NOT NULL
GROUP BY shop_id
HAVING count(*) FILTER (WHERE status = 'DISCOVERED') = 0
