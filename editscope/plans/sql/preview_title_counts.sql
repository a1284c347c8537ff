SELECT row_number() OVER (ORDER BY title ASC NULLS LAST, category ASC NULLS LAST) AS pos, title, category, n
FROM (SELECT title, category, count(*) AS n FROM revisions GROUP BY title, category
      ORDER BY title ASC NULLS LAST, category ASC NULLS LAST LIMIT 6) h
