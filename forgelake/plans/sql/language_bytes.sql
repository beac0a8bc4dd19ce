-- Bytes and files per repository and language.
SELECT repo_id, language, CAST(sum(size) AS BIGINT) AS bytes, count(*) AS files
FROM repo_files WHERE language IS NOT NULL GROUP BY 1, 2
