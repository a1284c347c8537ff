SELECT school,
       row_number() OVER (PARTITION BY school ORDER BY sum(size) DESC NULLS LAST, title ASC NULLS FIRST) AS rn,
       title, CAST(sum(size) AS BIGINT) AS total_volume
FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school, title
