-- Every archive line that is a valid envelope (copies included), with its envelope fields and
-- the archive hour of its file.
SELECT
  CAST(json_extract_string(value, '$.id') AS BIGINT) AS event_id,
  coalesce(CAST(json_extract(value, '$.repo.id') AS BIGINT), 0) AS repo_id,
  json_extract_string(value, '$.repo.name') AS repo_name,
  CAST(json_extract(value, '$.actor.id') AS BIGINT) AS actor_id,
  json_extract_string(value, '$.actor.login') AS actor_login,
  CAST(json_extract(value, '$.org.id') AS BIGINT) AS org_id,
  json_extract_string(value, '$.type') AS type,
  CAST(json_extract(value, '$.public') AS BOOLEAN) AS public,
  timezone('UTC', try_cast(upper(json_extract_string(value, '$.created_at')) AS TIMESTAMPTZ)) AS created_at,
  value AS data, file_name, line_no,
  CASE WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{1,2}\.json\.gz')
       THEN epoch(CAST(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) // 3600
            + CAST(regexp_extract(file_name, '-([0-9]{1,2})\.json\.gz$', 1) AS BIGINT) END AS file_hour
FROM archive_lines
WHERE json_valid(value)
  AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.id') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(value, '$.id'), '[0-9]{1,18}')
  AND coalesce(json_type(value, '$.type'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(value, '$.public'), 'NULL') IN ('NULL', 'BOOLEAN')
  AND (coalesce(json_type(value, '$.created_at'), 'NULL') = 'NULL'
       OR (json_type(value, '$.created_at') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(value, '$.created_at'),
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})')
           AND try_cast(upper(json_extract_string(value, '$.created_at')) AS TIMESTAMPTZ) IS NOT NULL))
  AND (coalesce(json_type(value, '$.repo'), 'NULL') = 'NULL'
       OR (json_type(value, '$.repo') = 'OBJECT' AND json_type(value, '$.repo.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')))
  AND (coalesce(json_type(value, '$.actor'), 'NULL') = 'NULL'
       OR (json_type(value, '$.actor') = 'OBJECT' AND json_type(value, '$.actor.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')))
  AND (coalesce(json_type(value, '$.org'), 'NULL') = 'NULL'
       OR (json_type(value, '$.org') = 'OBJECT' AND json_type(value, '$.org.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')))
