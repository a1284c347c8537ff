SELECT school, rn, title, total_volume, unique_editors FROM (
  SELECT school, title, CAST(sum(size) AS BIGINT) AS total_volume,
         count(DISTINCT user) AS unique_editors,
         row_number() OVER (PARTITION BY school ORDER BY sum(size) DESC NULLS LAST, title ASC NULLS FIRST) AS rn
  FROM revisions WHERE school IS NOT NULL AND school <> ''
  GROUP BY school, title
) ranked WHERE rn <= 15
