SELECT title, count(DISTINCT school) AS schools, count(*) AS edits,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
FROM revisions
WHERE school IS NOT NULL AND school <> '' AND title IS NOT NULL
GROUP BY title
HAVING count(DISTINCT school) >= 2
