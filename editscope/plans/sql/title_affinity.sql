WITH known AS (SELECT school, title FROM revisions WHERE school <> ''),
counted AS (SELECT school, title, count(*) AS edits FROM known GROUP BY school, title),
expected AS (
  SELECT school, title, edits,
         (SELECT count(*) FROM known k WHERE k.school = c.school)::DOUBLE
         * (SELECT count(*) FROM known k WHERE k.title IS NOT DISTINCT FROM c.title) / (SELECT count(*) FROM known) AS expected
  FROM counted c
)
SELECT school, title, edits, expected, edits / expected AS affinity FROM expected
