SELECT host, urls, rank FROM (
  SELECT host, count(*) AS urls, row_number() OVER (ORDER BY count(*) DESC, host) AS rank
  FROM frontier GROUP BY host)
WHERE rank <= 50
