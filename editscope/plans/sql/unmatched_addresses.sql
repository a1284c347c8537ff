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
)
SELECT e.user, count(*) AS edits FROM revisions e
WHERE e.user IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rules r WHERE starts_with(lower(e.user), lower(r.prefix)))
GROUP BY e.user
