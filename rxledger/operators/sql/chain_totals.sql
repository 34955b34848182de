-- Per chain (null chain its own group): pharmacies, reversal pairs, fills and price total.
WITH counted AS (
    SELECT c.npi, c.id, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), per_npi AS (
    SELECT k.npi,
           sum(coalesce(t.n, 0)) AS reverted,
           count(*) FILTER (WHERE t.n IS NULL) AS fills,
           coalesce(sum(CAST(k.price AS DECIMAL(38, 10))) FILTER (WHERE t.n IS NULL), 0) AS total_price
    FROM counted k LEFT JOIN tally t ON k.id = t.claim_id GROUP BY k.npi
), members AS (
    SELECT DISTINCT chain, npi FROM pharmacy_directory WHERE npi IS NOT NULL
)
SELECT m.chain, count(DISTINCT p.npi) AS pharmacies, CAST(sum(p.reverted) AS BIGINT) AS reverted,
       CAST(sum(p.fills) AS BIGINT) AS fills, CAST(sum(p.total_price) AS DOUBLE) AS total_price
FROM per_npi p JOIN members m ON p.npi = m.npi
GROUP BY m.chain
