-- The ten most starred repositories of each UTC day.
WITH s AS (SELECT CAST(created_at AS DATE) AS day, repo_id, count(*) AS stars,
                  arg_max(repo_name, event_id) AS repo_name
           FROM stored_events WHERE type = 'WatchEvent' AND created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY stars DESC, repo_id) AS INTEGER) AS rank FROM s)
SELECT day, repo_id, repo_name, stars, rank FROM r WHERE rank <= 10
