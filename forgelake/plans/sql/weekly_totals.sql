-- Weekly commits, additions, deletions and distinct authors per repository (weeks start on Sunday, UTC).
WITH c AS (SELECT DISTINCT ON (repo_id, sha) repo_id, author_login, timezone('UTC', committed_at) AS t,
                  additions, deletions
           FROM commit_changes)
SELECT repo_id, CAST(t AS DATE) - CAST(dayofweek(t) AS INTEGER) AS week, count(*) AS commits,
       CAST(sum(coalesce(additions, 0)) AS BIGINT) AS additions,
       CAST(sum(coalesce(deletions, 0)) AS BIGINT) AS deletions,
       count(DISTINCT author_login) AS authors
FROM c GROUP BY 1, 2
