-- Claims of pharmacies missing from the directory, null npi included.
SELECT id, ndc, npi, quantity, price, timestamp, source_file
FROM claim_records c
WHERE NOT EXISTS (SELECT 1 FROM pharmacy_directory d WHERE d.npi = c.npi)
