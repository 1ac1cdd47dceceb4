SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS bucket_start, avg(value) AS value
FROM metrics WHERE name = 'fetcher_average_persec.bytes_fetched_perSec' AND value IS NOT NULL
GROUP BY 1
