SELECT make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS bucket_start, sum(value) AS value
FROM metrics WHERE name = 'fetcher_counter.bytes_fetched' AND value IS NOT NULL
GROUP BY 1
