SELECT revid, 'https://wiki.example.org/w/index.php' || '?id=' || CAST(pageid AS VARCHAR) || '&diff=' || CAST(revid AS VARCHAR) AS url
FROM revisions
