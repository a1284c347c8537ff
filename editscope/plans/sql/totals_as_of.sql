SELECT school,
       CAST(coalesce(sum(size) FILTER (WHERE CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END <= TIMESTAMP '2025-01-01 00:00:00'), 0) AS BIGINT) AS volume,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END <= TIMESTAMP '2025-01-01 00:00:00') AS edits
FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school
