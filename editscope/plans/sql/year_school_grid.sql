SELECT y.range AS year, s.school
FROM range(2001, 2026) y, (SELECT DISTINCT school FROM revisions WHERE school IS NOT NULL AND school <> '') s
