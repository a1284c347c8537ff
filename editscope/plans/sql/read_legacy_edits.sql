SELECT revid, parentid, pageid, ns, title, user, userid, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS timestamp, comment,
       parsedcomment, size, CAST(NULL AS BIGINT) AS sizediff, minor, bot, new, top, tags, category,
       split_part(category, '_', 1) AS school
FROM revisions_v1
