-- Current version of every issue comment; comments whose latest event deletes them drop out.
WITH s AS (
  SELECT event_id, repo_id, created_at, json_extract_string(data, '$.payload.action') AS action,
         CAST(json_extract(data, '$.payload.comment.id') AS BIGINT) AS comment_id,
         CAST(json_extract(data, '$.payload.issue.id') AS BIGINT) AS issue_id,
         json_extract(data, '$.payload.comment') AS c
  FROM stored_events WHERE type = 'IssueCommentEvent'),
l AS (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY created_at DESC NULLS LAST, event_id DESC) AS rk
      FROM s WHERE comment_id IS NOT NULL)
SELECT comment_id, issue_id, repo_id,
       json_extract_string(c, '$.user.login') AS user_login,
       json_extract_string(c, '$.body') AS body,
       timezone('UTC', try_cast(upper(json_extract_string(c, '$.created_at')) AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(upper(json_extract_string(c, '$.updated_at')) AS TIMESTAMPTZ)) AS updated_at
FROM l WHERE rk = 1 AND coalesce(action, '') <> 'deleted'
