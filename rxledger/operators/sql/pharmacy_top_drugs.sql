-- Per listed pharmacy, the three drugs with most unreverted fills.
WITH counted AS (
    SELECT c.npi, c.ndc, c.id
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), reversed AS (
    SELECT DISTINCT claim_id FROM claim_reversals WHERE claim_id IS NOT NULL
), fills AS (
    SELECT k.npi, k.ndc, count(*) FILTER (WHERE r.claim_id IS NULL) AS fills
    FROM counted k LEFT JOIN reversed r ON k.id = r.claim_id GROUP BY k.npi, k.ndc
), ranked AS (
    SELECT npi, ndc, fills,
           row_number() OVER (PARTITION BY npi ORDER BY fills DESC, ndc ASC NULLS LAST) AS rank
    FROM fills
)
SELECT npi, CAST(rank AS INTEGER) AS rank, ndc, CAST(fills AS BIGINT) AS fills FROM ranked WHERE rank <= 3
