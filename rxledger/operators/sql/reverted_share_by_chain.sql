-- Per chain: valid member claims, reversed claims, reversal pairs and the reversed share.
WITH tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), valid AS (
    SELECT c.npi, coalesce(t.n, 0) AS n
    FROM claim_records c LEFT JOIN tally t ON c.id = t.claim_id
    WHERE c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), members AS (
    SELECT DISTINCT chain, npi FROM pharmacy_directory WHERE chain IS NOT NULL AND npi IS NOT NULL
), per_chain AS (
    SELECT m.chain, count(*) AS claims, count(*) FILTER (WHERE v.n > 0) AS reversed_claims, sum(v.n) AS reversal_rows
    FROM valid v JOIN members m ON v.npi = m.npi GROUP BY m.chain
)
SELECT chain, claims, reversed_claims, CAST(reversal_rows AS BIGINT) AS reversal_rows,
       reversed_claims / claims AS reversed_share
FROM per_chain
