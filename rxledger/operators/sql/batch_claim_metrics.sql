-- Claim metrics computed from the rows of raw claim files.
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
), listed AS (
    SELECT DISTINCT npi FROM pharmacy_directory WHERE npi IS NOT NULL
), counted AS (
    SELECT c.npi, c.ndc, c.id, c.quantity, c.price
    FROM parsed c
    WHERE c.npi IN (SELECT npi FROM listed)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), flagged AS (
    SELECT k.*, coalesce(t.n, 0) AS reversals FROM counted k LEFT JOIN tally t ON k.id = t.claim_id
), totals AS (
    SELECT npi, ndc,
           sum(reversals) AS reverted,
           count(*) FILTER (WHERE reversals = 0) AS fills,
           coalesce(sum(CAST(quantity AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS sum_qty,
           coalesce(sum(CAST(price AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS total_price
    FROM flagged GROUP BY npi, ndc
), priced AS (
    SELECT *, CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL
                   ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS unit
    FROM totals
)
SELECT npi, ndc, CAST(reverted AS BIGINT) AS reverted, CAST(fills AS BIGINT) AS fills,
       CAST(total_price AS DOUBLE) AS total_price,
       CASE WHEN unit IS NULL OR NOT isfinite(unit) THEN NULL
            WHEN abs(unit) < 9e5 THEN sign(unit) * floor(abs(unit) * 1e10 + 0.5) / 1e10
            ELSE unit END AS avg_price
FROM priced
