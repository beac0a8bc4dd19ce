-- Commit rows of repository 7001201 pushed from 2019-01-03 (inclusive) to 2019-01-05 (exclusive).
SELECT event_id, commit_index, repo_id, repo_name, pusher_login, branch, created_at, author_name, sha, message
FROM commit_rows
WHERE repo_id = 7001201 AND created_at >= TIMESTAMP '2019-01-03 00:00:00' AND created_at < TIMESTAMP '2019-01-05 00:00:00'
