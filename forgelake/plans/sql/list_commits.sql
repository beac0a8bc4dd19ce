-- Master commits of repository 7001201 on 2019-01-07, newest first.
SELECT event_id, commit_index, sha, author_name, message, created_at,
       row_number() OVER (ORDER BY created_at DESC, event_id DESC, commit_index DESC) AS position
FROM commit_rows
WHERE repo_id = 7001201 AND branch = 'refs/heads/master'
  AND created_at >= TIMESTAMP '2019-01-07 00:00:00' AND created_at < TIMESTAMP '2019-01-08 00:00:00'
