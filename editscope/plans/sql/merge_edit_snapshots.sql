SELECT revid, user, title, t AS timestamp, size, top, category, school, source,
       CAST(year(t) AS INTEGER) AS edit_year
FROM (
  SELECT revid, user, title, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t, size, top, category, school, 'current' AS source FROM revisions
  UNION ALL
  SELECT revid, user, title, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t, size, top, category, split_part(category, '_', 1), 'legacy'
  FROM revisions_v1 WHERE revid NOT IN (SELECT revid FROM revisions)
) m
