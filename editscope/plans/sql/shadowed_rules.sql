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
SELECT priority, prefix, category, shadowed_by, shadowing_category FROM (
  SELECT r.priority, r.prefix, r.category, s.priority AS shadowed_by, s.category AS shadowing_category,
         row_number() OVER (PARTITION BY r.priority ORDER BY s.priority) AS pick
  FROM rules r JOIN rules s ON s.priority < r.priority AND starts_with(lower(r.prefix), lower(s.prefix))
) m WHERE pick = 1
