SELECT revid, 'bad_time' AS problem FROM revisions WHERE CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END IS NULL
UNION ALL SELECT revid, 'no_user' FROM revisions WHERE user IS NULL
UNION ALL SELECT revid, 'no_size' FROM revisions WHERE size IS NULL
UNION ALL SELECT revid, 'no_school' FROM revisions WHERE school IS NULL OR school = ''
UNION ALL SELECT revid, 'school_mismatch' FROM revisions
  WHERE coalesce(school, '') <> '' AND coalesce(category, '') <> '' AND school <> split_part(category, '_', 1)
UNION ALL SELECT revid, 'bad_tags' FROM revisions
  WHERE tags IS NOT NULL AND NOT (CASE WHEN json_valid(tags) THEN json_type(tags) = 'ARRAY' ELSE false END)
UNION ALL SELECT revid, 'bad_flag' FROM revisions
  WHERE NOT (coalesce(minor IN (0, 1), false) AND coalesce(bot IN (0, 1), false)
             AND coalesce(new IN (0, 1), false) AND coalesce(top IN (0, 1), false))
