WITH e AS (SELECT school, size, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t FROM revisions WHERE school IS NOT NULL AND school <> ''),
schools AS (SELECT DISTINCT school FROM e),
years AS (SELECT range AS year FROM range(2001, 2026))
SELECT y.year, s.school,
       CAST(coalesce((SELECT sum(size) FROM e WHERE e.school = s.school
                      AND e.t <= make_timestamp(y.year, 12, 31, 23, 59, 59)), 0) AS BIGINT) AS edit_count,
       (SELECT count(*) FROM e WHERE e.school = s.school
        AND e.t <= make_timestamp(y.year, 1, 1, 0, 0, 0)) AS edit_volume
FROM years y, schools s
