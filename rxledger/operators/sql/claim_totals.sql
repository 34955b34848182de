-- Reversal pairs, fills and sums per (npi, ndc) of counted claims.
WITH listed AS (
    SELECT DISTINCT npi FROM pharmacy_directory WHERE npi IS NOT NULL
), counted AS (
    SELECT c.npi, c.ndc, c.id, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM listed)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), flagged AS (
    SELECT k.*, coalesce(t.n, 0) AS reversals FROM counted k LEFT JOIN tally t ON k.id = t.claim_id
)
SELECT npi, ndc,
       CAST(sum(reversals) AS BIGINT) AS reverted,
       CAST(count(*) FILTER (WHERE reversals = 0) AS BIGINT) AS fills,
       CAST(coalesce(sum(CAST(quantity AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS DOUBLE) AS sum_qty,
       CAST(coalesce(sum(CAST(price AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS DOUBLE) AS total_price
FROM flagged GROUP BY npi, ndc
