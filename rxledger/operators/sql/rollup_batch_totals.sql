-- Stored per-file totals rolled up into metrics per (npi, ndc).
WITH totals AS (
    SELECT npi, ndc, sum(reverted) AS reverted, sum(fills) AS fills,
           coalesce(sum(CAST(sum_qty AS DECIMAL(38, 10))), 0) AS sum_qty,
           coalesce(sum(CAST(total_price AS DECIMAL(38, 10))), 0) AS total_price
    FROM batch_totals GROUP BY npi, ndc
), priced AS (
    SELECT *, CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL
                   ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS unit
    FROM totals
)
SELECT npi, ndc, CAST(reverted AS BIGINT) AS reverted, CAST(fills AS BIGINT) AS fills,
       CAST(total_price AS DOUBLE) AS total_price,
       CASE WHEN unit IS NULL OR NOT isfinite(unit) THEN NULL
            WHEN abs(unit) < 9e5 THEN sign(unit) * floor(abs(unit) * 1e10 + 0.5) / 1e10
            ELSE unit END AS avg_price
FROM priced
