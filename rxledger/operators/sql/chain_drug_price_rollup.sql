-- Fills and prices per chain and drug, per chain, and overall, over valid unreversed listed claims.
WITH population AS (
    SELECT c.npi, c.ndc, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
      AND NOT EXISTS (SELECT 1 FROM claim_reversals r WHERE r.claim_id = c.id)
), members AS (
    SELECT DISTINCT chain, npi FROM pharmacy_directory WHERE chain IS NOT NULL AND npi IS NOT NULL
), leveled AS (
    SELECT 'chain_drug' AS level, m.chain, p.ndc, count(*) AS claims,
           sum(CAST(p.quantity AS DECIMAL(38, 10))) AS sum_qty, sum(CAST(p.price AS DECIMAL(38, 10))) AS total_price
    FROM population p JOIN members m ON p.npi = m.npi GROUP BY m.chain, p.ndc
    UNION ALL
    SELECT 'chain', m.chain, NULL, count(*), sum(CAST(p.quantity AS DECIMAL(38, 10))), sum(CAST(p.price AS DECIMAL(38, 10)))
    FROM population p JOIN members m ON p.npi = m.npi GROUP BY m.chain
    UNION ALL
    SELECT 'all', NULL, NULL, count(*), sum(CAST(quantity AS DECIMAL(38, 10))), sum(CAST(price AS DECIMAL(38, 10)))
    FROM population
)
SELECT level, chain, ndc, CAST(claims AS BIGINT) AS claims, CAST(sum_qty AS DOUBLE) AS sum_qty,
       CAST(total_price AS DOUBLE) AS total_price,
       CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS avg_price
FROM leveled
