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
)
SELECT file_name, idx, u1, u2, u3, title FROM points
