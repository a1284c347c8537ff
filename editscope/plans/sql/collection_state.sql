WITH parsed AS (
  SELECT *,
         CASE WHEN valid THEN json_exists(body, '$.error') ELSE false END AS has_error,
         CASE WHEN valid THEN json_extract_string(body, '$.error.code') END AS code,
         CASE WHEN valid THEN json_extract_string(body, '$.error.info') END AS info,
         CASE WHEN valid THEN coalesce(json_type(body, '$.continue'), 'NULL') <> 'NULL' ELSE false END AS has_more,
         CASE WHEN valid THEN json_extract(body, '$.continue') END AS cursor_json,
         CASE WHEN valid THEN CAST(coalesce(json_array_length(body, '$.query.usercontribs'), 0) AS BIGINT) END AS n
  FROM (SELECT *, coalesce(json_valid(body), false) AS valid FROM response_pages) v
),
triaged AS (
  SELECT *,
         CASE WHEN NOT valid THEN 'corrupt'
              WHEN has_error THEN CASE WHEN coalesce(contains(code, 'maxlag'), false)
                                         OR coalesce(contains(info, 'maxlag'), false)
                                       THEN 'retry' ELSE 'error' END
              WHEN has_more THEN 'more' ELSE 'last' END AS status
  FROM parsed
),
listed AS (
  SELECT run_id, priority, category, prefix, page_no, landed_at, pos, els[pos + 1] AS el
  FROM (SELECT *, unnest(range(CAST(coalesce(len(els), 0) AS BIGINT))) AS pos
        FROM (SELECT *, json_extract(body, '$.query.usercontribs[*]') AS els
              FROM triaged WHERE valid AND NOT has_error) u) x
),
contribs AS (
  SELECT run_id, priority, category, prefix, page_no, landed_at, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(el, '$.revid') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.revid') AS BIGINT) END AS revid,
         CASE WHEN json_type(el, '$.parentid') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.parentid') AS BIGINT) END AS parentid,
         CASE WHEN json_type(el, '$.pageid') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.pageid') AS BIGINT) END AS pageid,
         CASE WHEN json_type(el, '$.ns') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.ns') AS INTEGER) END AS ns,
         json_extract_string(el, '$.title') AS title,
         json_extract_string(el, '$.user') AS user,
         CASE WHEN json_type(el, '$.userid') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.userid') AS BIGINT) END AS userid,
         json_extract_string(el, '$.timestamp') AS timestamp_text,
         json_extract_string(el, '$.comment') AS comment,
         json_extract_string(el, '$.parsedcomment') AS parsedcomment,
         CASE WHEN json_type(el, '$.size') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.size') AS BIGINT) END AS size,
         CASE WHEN json_type(el, '$.sizediff') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(el, '$.sizediff') AS BIGINT) END AS sizediff,
         CASE WHEN json_type(el, '$.minor') = 'BOOLEAN' AND json_extract_string(el, '$.minor') = 'true' THEN 1 ELSE 0 END AS minor,
         CASE WHEN json_type(el, '$.bot') = 'BOOLEAN' AND json_extract_string(el, '$.bot') = 'true' THEN 1 ELSE 0 END AS bot,
         CASE WHEN json_type(el, '$.new') = 'BOOLEAN' AND json_extract_string(el, '$.new') = 'true' THEN 1 ELSE 0 END AS new,
         CASE WHEN json_type(el, '$.top') = 'BOOLEAN' AND json_extract_string(el, '$.top') = 'true' THEN 1 ELSE 0 END AS top,
         CASE WHEN json_type(el, '$.tags') = 'ARRAY' THEN CAST(json_extract(el, '$.tags') AS VARCHAR) END AS tags
  FROM listed
)
SELECT run_id, priority, prefix, pages, page_no AS last_page_no, status AS last_status,
       CASE WHEN status = 'more' THEN CAST(cursor_json AS VARCHAR) END AS cursor,
       status = 'last' AS complete
FROM (
  SELECT *, count(*) OVER (PARTITION BY run_id, priority) AS pages,
         row_number() OVER (PARTITION BY run_id, priority ORDER BY page_no DESC, landed_at DESC) AS pick
  FROM triaged
) l WHERE pick = 1
