-- Events whose id is at or below the highest valid id of every earlier archive hour.
WITH h AS (SELECT file_hour, max(event_id) AS hour_max, min(file_name) AS file_name
           FROM valid_lines WHERE file_hour IS NOT NULL GROUP BY file_hour),
c AS (SELECT file_hour, file_name,
             max(hour_max) OVER (ORDER BY file_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
      FROM h),
a AS (SELECT event_id, min(file_hour) AS file_hour FROM valid_lines WHERE file_hour IS NOT NULL GROUP BY event_id)
SELECT a.event_id, c.file_name, c.cursor
FROM a JOIN c ON a.file_hour = c.file_hour
WHERE c.cursor IS NOT NULL AND a.event_id <= c.cursor
