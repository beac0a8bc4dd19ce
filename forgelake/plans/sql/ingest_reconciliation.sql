-- Per archive file: lines read = accepted (the kept copy) + duplicates + rejected.
WITH k AS (SELECT file_name, line_no, data,
                  row_number() OVER (PARTITION BY event_id ORDER BY file_hour ASC NULLS LAST, line_no, data) = 1 AS kept
           FROM valid_lines),
v AS (SELECT file_name, count(*) FILTER (WHERE kept) AS accepted, count(*) FILTER (WHERE NOT kept) AS duplicates
      FROM k GROUP BY file_name),
l AS (SELECT file_name, count(*) AS lines FROM archive_lines GROUP BY file_name)
SELECT l.file_name, l.lines, coalesce(v.accepted, 0) AS accepted, coalesce(v.duplicates, 0) AS duplicates,
       l.lines - coalesce(v.accepted, 0) - coalesce(v.duplicates, 0) AS rejected
FROM l LEFT JOIN v ON l.file_name = v.file_name
