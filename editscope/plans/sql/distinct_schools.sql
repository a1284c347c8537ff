SELECT school, count(*) AS edits FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school
