-- Current state of every plain issue from its latest snapshot; deleted issues drop out.
WITH s AS (
  SELECT event_id, repo_id, type, created_at,
         json_extract_string(data, '$.payload.action') AS action,
         CAST(json_extract(data, '$.payload.issue.id') AS BIGINT) AS issue_id,
         json_extract(data, '$.payload.issue') AS issue
  FROM stored_events
  WHERE type IN ('IssuesEvent', 'IssueCommentEvent')
    AND coalesce(json_type(data, '$.payload.issue.pull_request'), 'NULL') = 'NULL'),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC NULLS LAST, event_id DESC) AS rk
  FROM s WHERE issue_id IS NOT NULL),
last_issue_action AS (
  SELECT issue_id, arg_max(action, (CASE WHEN created_at IS NULL THEN 0 ELSE 1 END, created_at, event_id)) AS action
  FROM s WHERE type = 'IssuesEvent' AND issue_id IS NOT NULL GROUP BY issue_id)
SELECT l.issue_id, l.repo_id,
       CAST(json_extract(l.issue, '$.number') AS BIGINT) AS number,
       json_extract_string(l.issue, '$.state') AS state,
       json_extract_string(l.issue, '$.title') AS title,
       CAST(json_extract(l.issue, '$.comments') AS BIGINT) AS comments,
       coalesce(json_extract_string(l.issue, '$.labels[*].name'), CAST([] AS VARCHAR[])) AS label_names,
       json_extract_string(l.issue, '$.assignee.login') AS assignee_login,
       CAST(json_extract(l.issue, '$.milestone.id') AS BIGINT) AS milestone_id,
       timezone('UTC', try_cast(upper(json_extract_string(l.issue, '$.created_at')) AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(upper(json_extract_string(l.issue, '$.updated_at')) AS TIMESTAMPTZ)) AS updated_at,
       timezone('UTC', try_cast(upper(json_extract_string(l.issue, '$.closed_at')) AS TIMESTAMPTZ)) AS closed_at
FROM latest l LEFT JOIN last_issue_action a ON l.issue_id = a.issue_id
WHERE l.rk = 1 AND coalesce(a.action, '') <> 'deleted'
