WITH e AS (SELECT school, title, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t FROM revisions WHERE school IS NOT NULL AND school <> '' AND title IS NOT NULL)
SELECT school, title, count(*) AS edits, min(t) AS first_edit, max(t) AS last_edit,
       CAST(date_diff('day', CAST(min(t) AS DATE), CAST(max(t) AS DATE)) AS INTEGER) AS span_days
FROM e GROUP BY school, title
