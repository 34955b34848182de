-- One current row per claim id from its latest file, plus the number of versions.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY id
               ORDER BY source_file DESC NULLS LAST,
                        (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
                         AND price IS NOT NULL AND NOT isnan(price) AND price >= 0) DESC,
                        timestamp DESC NULLS LAST,
                        CASE WHEN isnan(price) THEN NULL ELSE price END DESC NULLS LAST,
                        CASE WHEN isnan(quantity) THEN NULL ELSE quantity END DESC NULLS LAST,
                        ndc ASC NULLS LAST, npi ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY id) AS versions
    FROM claim_records WHERE id IS NOT NULL
)
SELECT id, ndc, npi, quantity, price, timestamp, source_file, versions FROM ranked WHERE rn = 1
