-- Invalid claims of listed pharmacies, with the time as epoch milliseconds.
SELECT id, ndc, npi, quantity, price, epoch_ms(timestamp) AS timestamp_ms, source_file
FROM claim_records
WHERE npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
  AND NOT (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
           AND price IS NOT NULL AND NOT isnan(price) AND price >= 0)
