WITH e AS (SELECT category, size, year(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END) AS y FROM revisions WHERE category <> '')
SELECT CAST(yr.range AS BIGINT) AS year, c.category,
       (SELECT count(*) FROM e WHERE e.category = c.category AND e.y = yr.range) AS edits,
       CAST(coalesce((SELECT sum(size) FROM e WHERE e.category = c.category AND e.y = yr.range), 0) AS BIGINT) AS volume
FROM range(2001, 2026) yr, (SELECT DISTINCT category FROM e) c
