-- Commits per repository and author, ranked.
WITH c AS (SELECT DISTINCT ON (repo_id, sha) * FROM commit_changes),
n AS (SELECT repo_id, author_login, count(*) AS contributions FROM c
      WHERE author_login IS NOT NULL GROUP BY repo_id, author_login)
SELECT repo_id, author_login, contributions,
       CAST(row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC, author_login COLLATE "binary") AS INTEGER) AS rank
FROM n
