-- A stored metrics report with whole reversal counts and prices rounded to ten decimals.
SELECT npi, ndc, CAST(round(reverted) AS BIGINT) AS reverted, fills, total_price,
       CASE WHEN abs(avg_price) < 9e5 THEN sign(avg_price) * floor(abs(avg_price) * 1e10 + 0.5) / 1e10
            ELSE avg_price END AS avg_price
FROM metric_reports
