WITH e AS (SELECT school, size, year(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END) AS y FROM revisions WHERE school IS NOT NULL AND school <> '')
SELECT yr.range AS year, s.school,
       (SELECT count(*) FROM e WHERE e.school = s.school AND e.y = yr.range) AS edits,
       CAST(coalesce((SELECT sum(size) FROM e WHERE e.school = s.school AND e.y = yr.range), 0) AS BIGINT) AS volume
FROM range(2001, 2026) yr, (SELECT DISTINCT school FROM e) s
