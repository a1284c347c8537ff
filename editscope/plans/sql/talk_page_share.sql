SELECT school, count(*) AS edits, count(*) FILTER (WHERE ns = 1) AS talk_edits,
       (count(*) FILTER (WHERE ns = 1)) / count(*) AS talk_edit_share,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(size) FILTER (WHERE ns = 1), 0) AS BIGINT) AS talk_volume,
       CASE WHEN coalesce(sum(size), 0) <> 0
            THEN coalesce(sum(size) FILTER (WHERE ns = 1), 0) / sum(size) END AS talk_volume_share
FROM revisions WHERE school IS NOT NULL AND school <> '' GROUP BY school
