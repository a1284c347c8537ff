WITH e AS (SELECT school, user, year(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END) AS y FROM revisions WHERE school IS NOT NULL AND school <> ''),
f AS (SELECT school, user, min(y) AS first_y FROM e WHERE user IS NOT NULL GROUP BY school, user),
g AS (SELECT CAST(yr.range AS BIGINT) AS year, s.school,
             (SELECT count(DISTINCT user) FROM e WHERE e.school = s.school AND e.y = yr.range) AS editors,
             (SELECT count(*) FROM f WHERE f.school = s.school AND f.first_y = yr.range) AS new_editors
      FROM range(2001, 2026) yr, (SELECT DISTINCT school FROM e) s)
SELECT year, school, editors, new_editors, editors - new_editors AS returning_editors FROM g
