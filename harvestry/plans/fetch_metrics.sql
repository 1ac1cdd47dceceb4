SELECT task_id,
       make_timestamp((epoch_us(ts) // 10000000) * 10000000) AS bucket_start,
       count(*) AS pages,
       sum(coalesce(bytes, 0)) AS bytes,
       count(*) / 10.0 AS pages_per_s,
       sum(coalesce(bytes, 0)) / 10.0 AS bytes_per_s
FROM fetch_log
GROUP BY 1, 2
