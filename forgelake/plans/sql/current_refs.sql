-- Live branches and tags per repository, with the head of the latest push.
WITH r AS (
  SELECT event_id, repo_id, type, created_at,
         CASE WHEN type = 'PushEvent' THEN json_extract_string(data, '$.payload.ref')
              WHEN json_extract_string(data, '$.payload.ref_type') = 'branch' THEN 'refs/heads/' || json_extract_string(data, '$.payload.ref')
              WHEN json_extract_string(data, '$.payload.ref_type') = 'tag' THEN 'refs/tags/' || json_extract_string(data, '$.payload.ref')
         END AS ref,
         CASE WHEN type = 'PushEvent' THEN json_extract_string(data, '$.payload.head') END AS head
  FROM stored_events WHERE type IN ('CreateEvent', 'DeleteEvent', 'PushEvent')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id, ref ORDER BY created_at DESC NULLS LAST, event_id DESC) AS rk,
         row_number() OVER (PARTITION BY repo_id, ref, type = 'PushEvent' ORDER BY created_at DESC NULLS LAST, event_id DESC) AS prk
  FROM r WHERE ref IS NOT NULL),
heads AS (SELECT repo_id, ref, head FROM ranked WHERE type = 'PushEvent' AND prk = 1)
SELECT l.repo_id, l.ref, h.head AS head_sha, l.created_at AS updated_at
FROM ranked l LEFT JOIN heads h ON l.repo_id = h.repo_id AND l.ref = h.ref
WHERE l.rk = 1 AND l.type <> 'DeleteEvent'
