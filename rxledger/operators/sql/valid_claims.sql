-- Claims whose quantity and price are present, not NaN and not negative.
SELECT id, ndc, npi, quantity, price, timestamp, source_file
FROM claim_records
WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
  AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
