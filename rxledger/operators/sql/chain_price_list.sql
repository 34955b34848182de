-- Stored pharmacy-drug unit prices (rounded) paired with every chain of the pharmacy.
WITH priced AS (
    SELECT ndc, npi,
           CASE WHEN abs(avg_price) < 9e5 THEN sign(avg_price) * floor(abs(avg_price) * 1e10 + 0.5) / 1e10
                ELSE avg_price END AS avg_price
    FROM metric_reports
)
SELECT p.ndc, p.npi, m.chain AS name, p.avg_price
FROM priced p JOIN (SELECT DISTINCT chain, npi FROM pharmacy_directory) m ON p.npi = m.npi
