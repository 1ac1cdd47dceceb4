SELECT url, host, shop_id, status, next_fetch_at, depth, error_count, updated_at
FROM frontier WHERE next_fetch_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
