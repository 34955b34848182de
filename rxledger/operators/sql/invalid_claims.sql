-- Claims whose quantity or price is missing, NaN or negative.
SELECT id, ndc, npi, quantity, price, timestamp, source_file
FROM claim_records
WHERE NOT (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
           AND price IS NOT NULL AND NOT isnan(price) AND price >= 0)
