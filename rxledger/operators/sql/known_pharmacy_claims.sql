-- Claims of pharmacies listed in the directory.
SELECT id, ndc, npi, quantity, price, timestamp, source_file
FROM claim_records
WHERE npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
