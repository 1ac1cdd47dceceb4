SELECT status, urls, rank FROM (
  SELECT status, count(*) AS urls, row_number() OVER (ORDER BY count(*) DESC, status) AS rank
  FROM frontier GROUP BY status)
WHERE rank <= 5
