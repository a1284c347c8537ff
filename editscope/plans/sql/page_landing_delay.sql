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
delays AS (
  SELECT *, epoch(landed_at - lag(landed_at) OVER (PARTITION BY run_id, priority, prefix ORDER BY landed_at)) AS delay
  FROM triaged
)
SELECT run_id, priority, prefix, count(*) AS landings, median(delay) AS median_delay_s, max(delay) AS longest_delay_s,
       count(*) FILTER (status = 'retry') AS retries, count(*) FILTER (status = 'error') AS errors
FROM delays GROUP BY run_id, priority, prefix
