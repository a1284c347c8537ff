SELECT category, split_part(category, '_', 1) AS school, bool_or(in_rules) AS in_rules
FROM (SELECT category, false AS in_rules FROM revisions
      UNION ALL SELECT category, true FROM prefix_rules) c
WHERE category IS NOT NULL
GROUP BY category
