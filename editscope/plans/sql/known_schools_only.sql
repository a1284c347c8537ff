SELECT revid, school, category FROM revisions WHERE school IS NOT NULL AND school <> ''
