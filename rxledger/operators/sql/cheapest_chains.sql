-- Per drug, the two lowest pharmacy unit prices of fresh claim metrics, with chains.
WITH counted AS (
    SELECT c.npi, c.ndc, c.id, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), reversed AS (
    SELECT DISTINCT claim_id FROM claim_reversals WHERE claim_id IS NOT NULL
), totals AS (
    SELECT k.npi, k.ndc,
           coalesce(sum(CAST(k.quantity AS DECIMAL(38, 10))) FILTER (WHERE r.claim_id IS NULL), 0) AS sum_qty,
           coalesce(sum(CAST(k.price AS DECIMAL(38, 10))) FILTER (WHERE r.claim_id IS NULL), 0) AS total_price
    FROM counted k LEFT JOIN reversed r ON k.id = r.claim_id GROUP BY k.npi, k.ndc
), unit AS (
    SELECT npi, ndc, CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL
                          ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS u
    FROM totals
), priced AS (
    SELECT npi, ndc, CASE WHEN u IS NULL OR NOT isfinite(u) THEN NULL
                          WHEN abs(u) < 9e5 THEN sign(u) * floor(abs(u) * 1e10 + 0.5) / 1e10 ELSE u END AS avg_price
    FROM unit
), pairs AS (
    SELECT p.ndc, p.npi, m.chain AS name, p.avg_price
    FROM priced p JOIN (SELECT DISTINCT chain, npi FROM pharmacy_directory) m ON p.npi = m.npi
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ndc, avg_price ORDER BY npi ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
        FROM pairs) WHERE rn = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY avg_price ASC NULLS LAST, npi, name) AS rank FROM firsts
)
SELECT ndc, list({'name': name, 'avg_price': avg_price} ORDER BY rank) AS chain FROM ranked WHERE rank <= 2 GROUP BY ndc
