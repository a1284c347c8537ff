WITH per AS (
  SELECT school, count(*) AS edits, CAST(coalesce(sum(size), 0) AS BIGINT) AS volume
  FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school
)
SELECT school, edits, volume,
       edits / (SELECT sum(edits) FROM per) AS edit_share,
       volume / (SELECT sum(volume) FROM per) AS volume_share
FROM per
