-- Valid claims whose unit price is more than ten times the median unit price of their drug.
WITH priced AS (
    SELECT *, price / quantity AS unit_price FROM claim_records
    WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity > 0
      AND price IS NOT NULL AND NOT isnan(price) AND price >= 0 AND ndc IS NOT NULL
), medians AS (
    SELECT ndc, median(unit_price) AS drug_median FROM priced GROUP BY ndc
)
SELECT p.id, p.ndc, p.npi, p.quantity, p.price, p.timestamp, p.source_file, p.unit_price, m.drug_median
FROM priced p JOIN medians m ON p.ndc = m.ndc
WHERE p.unit_price > 10 * m.drug_median
