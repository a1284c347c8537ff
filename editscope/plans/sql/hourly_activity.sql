WITH e AS (SELECT school, size, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS t FROM revisions WHERE school IS NOT NULL AND school <> '')
SELECT s.school, CAST(d.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour,
       (SELECT count(*) FROM e WHERE e.school = s.school AND isodow(e.t) = d.range AND hour(e.t) = h.range) AS edits,
       CAST(coalesce((SELECT sum(size) FROM e WHERE e.school = s.school AND isodow(e.t) = d.range AND hour(e.t) = h.range), 0) AS BIGINT) AS volume
FROM (SELECT DISTINCT school FROM e) s, range(1, 8) d, range(0, 24) h
