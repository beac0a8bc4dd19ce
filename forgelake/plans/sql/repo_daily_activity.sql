-- Daily activity counters per repository.
SELECT repo_id, CAST(created_at AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(CASE WHEN type = 'PushEvent' AND json_type(data, '$.payload.commits') = 'ARRAY'
                              THEN least(json_array_length(data, '$.payload.commits'), 51) END), 0) AS BIGINT) AS commits,
       count(*) FILTER (WHERE type = 'WatchEvent') AS stars,
       count(*) FILTER (WHERE type = 'ForkEvent') AS forks,
       count(*) FILTER (WHERE type = 'IssuesEvent' AND json_extract_string(data, '$.payload.action') = 'opened') AS issues_opened,
       count(*) FILTER (WHERE type = 'PullRequestEvent' AND json_extract_string(data, '$.payload.action') = 'opened') AS pulls_opened,
       count(*) FILTER (WHERE type = 'PullRequestEvent' AND json_extract_string(data, '$.payload.action') = 'closed'
                        AND json_extract(data, '$.payload.pull_request.merged') = 'true') AS pulls_merged,
       count(DISTINCT actor_id) AS actors
FROM stored_events
WHERE created_at IS NOT NULL
GROUP BY repo_id, CAST(created_at AS DATE)
