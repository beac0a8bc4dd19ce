-- Hours from 2019-01-01 00:00 to 2019-01-15 00:00 whose archive is missing or has no valid line.
WITH m AS (SELECT h AS hour, strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS file_name
           FROM range(TIMESTAMP '2019-01-01 00:00:00', TIMESTAMP '2019-01-15 00:00:01', INTERVAL 1 HOUR) t(h)),
f AS (SELECT file_name FROM archive_lines GROUP BY file_name),
ok AS (SELECT file_name FROM valid_lines GROUP BY file_name)
SELECT m.hour, m.file_name,
       CASE WHEN f.file_name IS NULL THEN 'missing' ELSE 'no_valid_lines' END AS reason
FROM m LEFT JOIN f ON m.file_name = f.file_name LEFT JOIN ok ON m.file_name = ok.file_name
WHERE ok.file_name IS NULL
