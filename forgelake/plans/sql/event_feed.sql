-- Public events of organisation 6200001, newest first.
SELECT event_id, type, actor_login, repo_name, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, event_id DESC) AS position
FROM stored_events
WHERE org_id = 6200001 AND public
