WITH parsed AS (
  SELECT *,
         CASE WHEN valid THEN json_exists(body, '$.error') ELSE false END AS has_error,
         CASE WHEN valid THEN json_extract_string(body, '$.error.code') END AS code,
         CASE WHEN valid THEN json_extract_string(body, '$.error.info') END AS info,
         CASE WHEN valid THEN coalesce(json_type(body, '$.continue'), 'NULL') <> 'NULL' ELSE false END AS has_more,
         CASE WHEN valid THEN json_extract(body, '$.continue') END AS cursor_json,
         CASE WHEN valid THEN CAST(coalesce(json_array_length(body, '$.query.usercontribs'), 0) AS BIGINT) END AS n
  FROM (SELECT *, coalesce(json_valid(body), false) AS valid FROM (SELECT * FROM response_pages UNION ALL SELECT * FROM later_response_pages)) v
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
  SELECT run_id, CAST(json_extract_string(el, '$.revid') AS BIGINT) AS revid, CAST(json_extract_string(el, '$.pageid') AS BIGINT) AS pageid,
         json_extract_string(el, '$.title') AS title, coalesce(json_extract_string(el, '$.commenthidden') = 'true', false) AS hidden
  FROM listed
),
titles AS (SELECT pageid, arg_max(title, run_id) AS title FROM contribs WHERE title IS NOT NULL AND pageid IS NOT NULL GROUP BY pageid),
shown AS (SELECT revid, arg_max(hidden, run_id) AS hidden FROM contribs WHERE revid IS NOT NULL GROUP BY revid),
synced AS (
  SELECT r.revid, coalesce(t.title, r.title) AS title, CASE WHEN NOT coalesce(s.hidden, false) THEN r.comment END AS comment,
         r.title AS old_title, r.comment AS old_comment
  FROM revisions r LEFT JOIN titles t ON t.pageid = r.pageid LEFT JOIN shown s ON s.revid = r.revid
)
SELECT revid, title, comment, title IS DISTINCT FROM old_title AS retitled, comment IS DISTINCT FROM old_comment AS redacted FROM synced
