WITH rules AS (
  SELECT CAST(row_number() OVER (ORDER BY spec_no, octet NULLS FIRST) - 1 AS INTEGER) AS priority,
         category,
         CASE WHEN octet IS NULL THEN stem ELSE stem || CAST(octet AS VARCHAR) || '.' END AS prefix,
         spec_no
  FROM (
    SELECT spec_no, category, stem, CAST(NULL AS INTEGER) AS octet
    FROM prefix_rules WHERE lo IS NULL OR hi IS NULL
    UNION ALL
    SELECT spec_no, category, stem, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS octet
    FROM prefix_rules WHERE lo IS NOT NULL AND hi IS NOT NULL
  ) expanded
),
winner AS (
  SELECT revid, user, priority, category FROM (
    SELECT e.revid, e.user, r.priority, r.category,
           row_number() OVER (PARTITION BY e.revid ORDER BY r.priority) AS pick
    FROM revisions e JOIN rules r ON starts_with(lower(e.user), lower(r.prefix))
  ) m WHERE pick = 1
)
SELECT revid, user, priority, category, split_part(category, '_', 1) AS school FROM winner
