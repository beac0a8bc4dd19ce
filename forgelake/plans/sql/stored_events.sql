-- The deduplicated event store, in DuckDB SQL: valid envelopes only, one
-- row per id, the copy from the earliest file hour and lowest line kept.
SELECT event_id, repo_id, type, created_at, data, repo_name, actor_id, actor_login, org_id, public, file_name, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_hour ASC NULLS LAST, line_no, data) AS rk
  FROM valid_lines
) d
WHERE rk = 1
