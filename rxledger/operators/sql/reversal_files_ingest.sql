-- One row per element of each raw reversal file.
SELECT json_extract_string(e, '$.id') AS id,
       json_extract_string(e, '$.claim_id') AS claim_id,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(e, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END AS timestamp,
       source_file
FROM (SELECT source_file, unnest(from_json(body, '["JSON"]')) AS e FROM reversal_batches)
