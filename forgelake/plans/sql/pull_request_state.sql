-- Current state of every pull request from the snapshot in its latest event.
WITH s AS (
  SELECT event_id, repo_id, created_at, json_extract(data, '$.payload.pull_request') AS pr,
         CAST(json_extract(data, '$.payload.pull_request.id') AS BIGINT) AS pr_id
  FROM stored_events
  WHERE type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')),
l AS (SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY created_at DESC NULLS LAST, event_id DESC) AS rk
      FROM s WHERE pr_id IS NOT NULL)
SELECT pr_id, repo_id,
       CAST(json_extract(pr, '$.number') AS BIGINT) AS number,
       json_extract_string(pr, '$.state') AS state,
       CAST(json_extract(pr, '$.merged') AS BOOLEAN) AS merged,
       json_extract_string(pr, '$.title') AS title,
       json_extract_string(pr, '$.head.ref') AS head_ref,
       json_extract_string(pr, '$.base.ref') AS base_ref,
       CAST(json_extract(pr, '$.comments') AS BIGINT) AS comments,
       CAST(json_extract(pr, '$.review_comments') AS BIGINT) AS review_comments,
       timezone('UTC', try_cast(upper(json_extract_string(pr, '$.created_at')) AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(upper(json_extract_string(pr, '$.updated_at')) AS TIMESTAMPTZ)) AS updated_at,
       timezone('UTC', try_cast(upper(json_extract_string(pr, '$.closed_at')) AS TIMESTAMPTZ)) AS closed_at,
       timezone('UTC', try_cast(upper(json_extract_string(pr, '$.merged_at')) AS TIMESTAMPTZ)) AS merged_at
FROM l WHERE rk = 1
