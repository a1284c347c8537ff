SELECT title, category, count(*) AS n FROM revisions GROUP BY title, category
