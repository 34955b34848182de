-- Valid claims minus those sharing (source_file, id) with an invalid claim.
WITH bad AS (
    SELECT DISTINCT source_file, id FROM claim_records
    WHERE id IS NOT NULL
      AND NOT (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
               AND price IS NOT NULL AND NOT isnan(price) AND price >= 0)
)
SELECT id, ndc, npi, quantity, price, timestamp, source_file
FROM claim_records c
WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
  AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
  AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.source_file = c.source_file AND b.id = c.id)
