-- Parsed claims plus the rows of raw claim files, nothing merged.
WITH parsed AS (
    SELECT * FROM (WITH elements AS (
        SELECT source_file, unnest(from_json(body, '["JSON"]')) AS e FROM claim_batches
    ), fields AS (
        SELECT source_file,
               json_extract_string(e, '$.id') AS id,
               json_extract_string(e, '$.ndc') AS ndc,
               json_extract_string(e, '$.npi') AS npi,
               json_extract_string(e, '$.quantity') AS q,
               json_extract_string(e, '$.price') AS p,
               json_extract_string(e, '$.timestamp') AS ts
        FROM elements
    )
    SELECT id, ndc, npi,
           CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q AS DOUBLE) END AS quantity,
           CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END AS timestamp,
           source_file
    FROM fields
    )
)
SELECT id, ndc, npi, quantity, price, timestamp, source_file FROM claim_records
UNION ALL
SELECT id, ndc, npi, quantity, price, timestamp, source_file FROM parsed
