-- Per drug and chain, what its units cost and what they would cost at the drug's cheapest chain.
WITH counted AS (
    SELECT c.npi, c.ndc, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
      AND c.ndc IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM claim_reversals r WHERE r.claim_id = c.id)
), per_chain AS (
    SELECT k.ndc, m.chain, sum(CAST(k.quantity AS DECIMAL(38, 10))) AS sum_qty,
           sum(CAST(k.price AS DECIMAL(38, 10))) AS total_price
    FROM counted k JOIN (SELECT DISTINCT chain, npi FROM pharmacy_directory WHERE chain IS NOT NULL) m ON k.npi = m.npi
    GROUP BY k.ndc, m.chain
), unit AS (
    SELECT ndc, chain, CAST(sum_qty AS DOUBLE) AS sum_qty, CAST(total_price AS DOUBLE) AS total_price,
           CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL
                            ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS u
    FROM per_chain
), priced AS (
    SELECT ndc, chain, sum_qty, total_price,
           CASE WHEN u IS NULL OR NOT isfinite(u) THEN NULL
                            WHEN abs(u) < 9e5 THEN sign(u) * floor(abs(u) * 1e10 + 0.5) / 1e10 ELSE u END AS avg_price
    FROM unit
), best AS (
    SELECT DISTINCT ON (ndc) ndc, chain AS best_chain, avg_price AS best_price
    FROM priced WHERE avg_price IS NOT NULL ORDER BY ndc, avg_price, chain
)
SELECT p.ndc, p.chain, p.sum_qty, p.total_price, p.avg_price, b.best_chain, b.best_price, p.sum_qty * b.best_price AS best_cost
FROM priced p LEFT JOIN best b ON p.ndc = b.ndc
