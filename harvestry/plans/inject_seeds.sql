WITH lines AS (
  SELECT line_id, regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM seed_lines),
seeds AS (
  SELECT line_id, string_split(line, chr(9)) AS fields FROM lines
  WHERE line <> '' AND NOT starts_with(line, '#')),
firsts AS (
  SELECT line_id, fields[1] AS url,
         list_filter(list_transform(list_filter(fields[2:], lambda f: trim(f) <> '' AND contains(f, '=')),
                                    lambda f: {'k': regexp_replace(split_part(f, '=', 1), '^\s+|\s+$', '', 'g'),
                                          'v': regexp_replace(regexp_extract(f, '^[^=]*=(.*)$', 1), '^\s+|\s+$', '', 'g')}),
                     lambda p: p.k = 'shopId')[1].v AS shop_value
  FROM seeds),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY line_id) AS rn FROM firsts) WHERE rn = 1)
SELECT url, host, shop_id, status, next_fetch_at, depth, error_count, updated_at FROM frontier
UNION ALL
SELECT url, lower(regexp_replace(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')),
       CASE WHEN regexp_matches(shop_value, '^[+-]?[0-9]+$') THEN TRY_CAST(shop_value AS BIGINT) END,
       'DISCOVERED', TIMESTAMPTZ '2026-03-09 00:00:00+00', 0, 0, TIMESTAMPTZ '2026-03-09 00:00:00+00'
FROM one WHERE url NOT IN (SELECT url FROM frontier)
