-- Per drug and ISO week: valid claims, sums and unit price.
WITH weekly AS (
    SELECT ndc, CAST(date_trunc('week', timestamp) AS DATE) AS week, count(*) AS claims,
           CAST(sum(CAST(quantity AS DECIMAL(38, 10))) AS DOUBLE) AS sum_qty,
           CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS total_price
    FROM claim_records
    WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
      AND price IS NOT NULL AND NOT isnan(price) AND price >= 0 AND timestamp IS NOT NULL
    GROUP BY ndc, week
)
SELECT *, CASE WHEN sum_qty = 0 OR NOT isfinite(total_price / sum_qty) THEN NULL ELSE total_price / sum_qty END AS unit_price
FROM weekly
