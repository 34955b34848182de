-- Per raw claim file: elements, invalid elements, missing key fields, unreadable times, extra keys.
WITH elements AS (
    SELECT source_file, unnest(from_json(body, '["JSON"]')) AS e FROM claim_batches
), fields AS (
    SELECT source_file,
           json_extract_string(e, '$.id') AS id,
           json_extract_string(e, '$.ndc') AS ndc,
           json_extract_string(e, '$.npi') AS npi,
           json_extract_string(e, '$.quantity') AS q,
           json_extract_string(e, '$.price') AS p,
           json_extract_string(e, '$.timestamp') AS ts,
           len(list_filter(json_keys(e), lambda k: k NOT IN ('id', 'ndc', 'npi', 'quantity', 'price', 'timestamp'))) > 0 AS extra
    FROM elements
), typed AS (
    SELECT source_file, id, ndc, npi, extra,
           CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q AS DOUBLE) END AS quantity,
           CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%S') END AS timestamp
    FROM fields
), per_file AS (
    SELECT source_file, count(*) AS elements,
           count(*) FILTER (WHERE NOT (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
                                       AND price IS NOT NULL AND NOT isnan(price) AND price >= 0)) AS invalid,
           count(*) FILTER (WHERE id IS NULL OR ndc IS NULL OR npi IS NULL) AS missing_key,
           count(*) FILTER (WHERE timestamp IS NULL) AS bad_time,
           count(*) FILTER (WHERE extra) AS extra_keys
    FROM typed GROUP BY source_file
)
SELECT f.source_file, coalesce(p.elements, 0) AS elements, coalesce(p.invalid, 0) AS invalid,
       coalesce(p.missing_key, 0) AS missing_key, coalesce(p.bad_time, 0) AS bad_time,
       coalesce(p.extra_keys, 0) AS extra_keys
FROM (SELECT DISTINCT source_file FROM claim_batches) f LEFT JOIN per_file p ON f.source_file = p.source_file
