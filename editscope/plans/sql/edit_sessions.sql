WITH timed AS (
  SELECT school, "user", title, sizediff, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS made
  FROM revisions WHERE school <> '' AND "user" IS NOT NULL
),
known AS (SELECT *, lag(made) OVER (PARTITION BY school, "user" ORDER BY made) AS before FROM timed WHERE made IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR made > before + INTERVAL 1 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY school, "user" ORDER BY made RANGE UNBOUNDED PRECEDING) AS session
  FROM known
)
SELECT school, "user", min(made) AS started_at, max(made) AS ended_at, count(*) AS edits, count(DISTINCT title) AS titles,
       CAST(sum(sizediff) AS BIGINT) AS net_change
FROM numbered GROUP BY school, "user", session
