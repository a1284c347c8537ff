WITH per AS (
  SELECT school, user, count(*) AS n FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school, user
), top AS (
  SELECT school, user, n FROM (
    SELECT school, user, n, row_number() OVER (PARTITION BY school ORDER BY n DESC, user) AS pick
    FROM per WHERE user IS NOT NULL) p WHERE pick = 1
)
SELECT p.school, CAST(sum(p.n) AS BIGINT) AS edits, count(p.user) AS editors, t.user AS top_editor,
       t.n AS top_editor_edits, t.n / sum(p.n) AS top_editor_share
FROM per p LEFT JOIN top t ON t.school = p.school
GROUP BY p.school, t.user, t.n
