-- One row per pushed commit (positions below 51), from stored_events.
SELECT e.event_id, CAST(i AS INTEGER) AS commit_index, e.repo_id,
       left(e.repo_name, 100) AS repo_name, e.actor_login AS pusher_login,
       json_extract_string(e.data, '$.payload.ref') AS branch, e.created_at,
       json_extract_string(e.data, '$.payload.commits[' || i || '].author.name') AS author_name,
       left(json_extract_string(e.data, '$.payload.commits[' || i || '].sha'), 100) AS sha,
       json_extract_string(e.data, '$.payload.commits[' || i || '].message') AS message,
       CAST(NULL AS VARCHAR) AS "commit"
FROM stored_events e, range(0, 51) r(i)
WHERE e.type = 'PushEvent'
  AND json_type(e.data, '$.payload.commits') = 'ARRAY'
  AND i < json_array_length(e.data, '$.payload.commits')
