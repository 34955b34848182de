-- Per (ndc, avg_price), the pharmacy-chain pair with the smallest npi, then name.
WITH priced AS (
    SELECT ndc, npi,
           CASE WHEN abs(avg_price) < 9e5 THEN sign(avg_price) * floor(abs(avg_price) * 1e10 + 0.5) / 1e10
                ELSE avg_price END AS avg_price
    FROM metric_reports
), pairs AS (
    SELECT p.ndc, p.npi, m.chain AS name, p.avg_price
    FROM priced p JOIN (SELECT DISTINCT chain, npi FROM pharmacy_directory) m ON p.npi = m.npi
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ndc, avg_price ORDER BY npi ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
    FROM pairs
)
SELECT ndc, npi, name, avg_price FROM ranked WHERE rn = 1
