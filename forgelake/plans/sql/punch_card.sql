-- Commits by weekday (0 = Sunday) and hour, UTC.
WITH c AS (SELECT DISTINCT ON (repo_id, sha) repo_id, timezone('UTC', committed_at) AS t FROM commit_changes)
SELECT repo_id, CAST(dayofweek(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS commits
FROM c GROUP BY 1, 2, 3
