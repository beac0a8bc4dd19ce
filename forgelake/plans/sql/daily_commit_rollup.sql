-- Master-branch commits per repository and UTC day.
SELECT repo_id, arg_min(repo_name, event_id) AS repo_name, CAST(created_at AS DATE) AS day,
       count(*) AS num_commits
FROM commit_rows
WHERE branch = 'refs/heads/master' AND created_at IS NOT NULL
GROUP BY repo_id, CAST(created_at AS DATE)
