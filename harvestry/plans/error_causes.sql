SELECT status, coalesce(metadata['error.cause'][1], 'unknown') AS cause, count(*) AS urls, count(DISTINCT host) AS hosts
FROM frontier
WHERE status IN ('FETCH_ERROR', 'ERROR')
GROUP BY 1, 2
