WITH hosts AS (
  SELECT url, lower(regexp_replace(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS by_host
  FROM frontier),
labels AS (SELECT DISTINCT by_host, string_split(by_host, '.') AS parts FROM hosts),
cands AS (
  SELECT by_host, parts, i, array_to_string(parts[i:], '.') AS suffix
  FROM labels, range(1, len(parts) + 1) AS r(i)),
best AS (
  SELECT l.by_host, min(c.i) AS start
  FROM labels l LEFT JOIN cands c ON c.by_host = l.by_host AND c.suffix IN (SELECT lower(suffix) FROM public_suffixes)
  GROUP BY l.by_host),
domains AS (
  SELECT b.by_host,
         CASE WHEN regexp_matches(b.by_host, '^[0-9]{1,3}(\.[0-9]{1,3}){3}$') OR starts_with(b.by_host, '[') THEN b.by_host
              WHEN start = 1 THEN b.by_host
              WHEN start IS NOT NULL THEN array_to_string(l.parts[start - 1:], '.')
              WHEN len(l.parts) >= 2 THEN array_to_string(l.parts[-2:], '.')
              ELSE b.by_host END AS by_domain
  FROM best b JOIN labels l USING (by_host))
SELECT h.url, h.by_host, d.by_domain, i.ip AS by_ip
FROM hosts h LEFT JOIN domains d USING (by_host) LEFT JOIN host_ips i ON i.host = h.by_host
