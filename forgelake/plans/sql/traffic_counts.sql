-- Views and clones per repository over the 14-day window: per UTC day and in total.
WITH h AS (SELECT repo_id, kind, visitor, CAST(timezone('UTC', ts) AS DATE) AS day FROM traffic_hits
           WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2019-01-15 00:00:00+00'
             AND kind IN ('view', 'clone'))
SELECT repo_id, kind, 'day' AS level, day AS bucket, count(*) AS count, count(DISTINCT visitor) AS uniques
FROM h GROUP BY 1, 2, 4
UNION ALL
SELECT repo_id, kind, 'total' AS level, CAST(NULL AS DATE) AS bucket, count(*) AS count, count(DISTINCT visitor) AS uniques
FROM h GROUP BY 1, 2
