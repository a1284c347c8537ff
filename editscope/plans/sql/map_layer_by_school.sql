WITH files AS (
  SELECT file_name, trim(string_agg(text, chr(10) ORDER BY line_no), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS whole
  FROM coord_lines GROUP BY file_name
),
pieces AS (
  SELECT file_name, k, parts[k] AS line
  FROM (SELECT file_name, parts, unnest(range(1, len(parts) + 1)) AS k
        FROM (SELECT file_name, string_split(whole, chr(10)) AS parts FROM files) s) u
),
fields AS (
  SELECT file_name, CAST(k - 2 AS BIGINT) AS idx, line, string_split(line, chr(9)) AS f
  FROM pieces WHERE k > 1
),
points AS (
  SELECT file_name, idx, CASE WHEN regexp_matches(f[1], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_extract(f[1], '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(f[1], '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END AS u1, CASE WHEN regexp_matches(f[2], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_extract(f[2], '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(f[2], '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END AS u2, CASE WHEN regexp_matches(f[3], '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_extract(f[3], '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(f[3], '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END AS u3,
         f[4] AS title, line, f
  FROM fields
),
bounds AS (
  SELECT min(u1) AS lo1, max(u1) AS hi1, min(u2) AS lo2, max(u2) AS hi2, min(u3) AS lo3, max(u3) AS hi3
  FROM points
),
scaled AS (
  SELECT file_name, idx, title,
         CASE WHEN hi1 <> lo1 THEN ((u1 - lo1) / (hi1 - lo1) - 0.5) * 20 END AS x,
         CASE WHEN hi2 <> lo2 THEN ((u2 - lo2) / (hi2 - lo2) - 0.5) * 20 END AS y,
         CASE WHEN hi3 <> lo3 THEN ((u3 - lo3) / (hi3 - lo3) - 0.5) * 20 END AS z
  FROM points, bounds
),
counted AS (SELECT title AS article, school, count(*) AS n FROM revisions WHERE school <> '' AND title IS NOT NULL GROUP BY title, school),
ranked AS (SELECT *, row_number() OVER (PARTITION BY article ORDER BY n DESC, school) AS place FROM counted),
layer AS (
  SELECT article, CAST(sum(n) AS BIGINT) AS edits, count(*) AS schools, max(school) FILTER (place = 1) AS school, max(n) FILTER (place = 1) AS school_edits
  FROM ranked GROUP BY article
)
SELECT file_name, idx, title, x, y, z, coalesce(edits, 0) AS edits, coalesce(schools, 0) AS schools, school, coalesce(school_edits, 0) AS school_edits
FROM scaled LEFT JOIN layer ON article = regexp_replace(title, '\r$', '')
