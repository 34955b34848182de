-- Distinct delivered files per (npi, ndc) holding a valid claim of a listed pharmacy.
SELECT npi, ndc, count(DISTINCT source_file) AS files
FROM claim_records
WHERE npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
  AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
GROUP BY npi, ndc
