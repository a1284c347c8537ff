SELECT school, title, CAST(sum(size) AS BIGINT) AS total_volume,
       count(DISTINCT user) AS unique_editors, count(*) AS edits
FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school, title
