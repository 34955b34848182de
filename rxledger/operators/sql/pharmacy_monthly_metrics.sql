-- Claim metrics per (npi, ndc, month) of valid claims of listed pharmacies with a claim time.
WITH counted AS (
    SELECT c.npi, c.ndc, CAST(date_trunc('month', c.timestamp) AS DATE) AS month, c.id, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.timestamp IS NOT NULL
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), flagged AS (
    SELECT k.*, coalesce(t.n, 0) AS reversals FROM counted k LEFT JOIN tally t ON k.id = t.claim_id
), totals AS (
    SELECT npi, ndc, month,
           sum(reversals) AS reverted,
           count(*) FILTER (WHERE reversals = 0) AS fills,
           coalesce(sum(CAST(quantity AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS sum_qty,
           coalesce(sum(CAST(price AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS total_price
    FROM flagged GROUP BY npi, ndc, month
), priced AS (
    SELECT *, CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL
                   ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS unit
    FROM totals
)
SELECT npi, ndc, month, CAST(reverted AS BIGINT) AS reverted, CAST(fills AS BIGINT) AS fills,
       CAST(total_price AS DOUBLE) AS total_price,
       CASE WHEN unit IS NULL OR NOT isfinite(unit) THEN NULL
            WHEN abs(unit) < 9e5 THEN sign(unit) * floor(abs(unit) * 1e10 + 0.5) / 1e10
            ELSE unit END AS avg_price
FROM priced
