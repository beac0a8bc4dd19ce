-- Lines, bytes and rejects per archive day; a line is accepted when it is a valid envelope.
WITH ok AS (
  SELECT file_name, line_no, value,
    CASE WHEN NOT json_valid(value) THEN false ELSE (json_type(value) = 'OBJECT'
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
    ) IS TRUE END AS valid
  FROM archive_lines)
SELECT CAST(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
       count(DISTINCT file_name) AS files, count(*) AS lines,
       CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE valid) AS accepted,
       count(*) FILTER (WHERE NOT valid) AS rejected
FROM ok GROUP BY 1
