-- Archive lines that are not valid envelopes, with the first failing check.
SELECT file_name, line_no, value, reason FROM (
  SELECT file_name, line_no, value,
    CASE
      WHEN NOT json_valid(value) THEN 'not_json'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(value, '$.id') <> 'VARCHAR', true)
           OR NOT regexp_full_match(json_extract_string(value, '$.id'), '[0-9]{1,18}') THEN 'bad_id'
      WHEN coalesce(json_type(value, '$.type'), 'NULL') NOT IN ('NULL', 'VARCHAR')
           OR coalesce(json_type(value, '$.public'), 'NULL') NOT IN ('NULL', 'BOOLEAN')
           OR NOT (coalesce(json_type(value, '$.created_at'), 'NULL') = 'NULL'
                   OR (json_type(value, '$.created_at') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(value, '$.created_at'),
                           '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})')
                       AND try_cast(upper(json_extract_string(value, '$.created_at')) AS TIMESTAMPTZ) IS NOT NULL))
           OR NOT (coalesce(json_type(value, '$.repo'), 'NULL') = 'NULL'
                   OR (json_type(value, '$.repo') = 'OBJECT' AND coalesce(json_type(value, '$.repo.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)))
           OR NOT (coalesce(json_type(value, '$.actor'), 'NULL') = 'NULL'
                   OR (json_type(value, '$.actor') = 'OBJECT' AND coalesce(json_type(value, '$.actor.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)))
           OR NOT (coalesce(json_type(value, '$.org'), 'NULL') = 'NULL'
                   OR (json_type(value, '$.org') = 'OBJECT' AND coalesce(json_type(value, '$.org.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)))
        THEN 'bad_field'
    END AS reason
  FROM archive_lines
) r
WHERE reason IS NOT NULL
