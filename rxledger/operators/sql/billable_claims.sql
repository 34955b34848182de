-- Valid claims of listed pharmacies that no reversal names; repeated rows all stay.
SELECT c.*
FROM claim_records c
WHERE c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
  AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
  AND c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM claim_reversals r WHERE r.claim_id = c.id)
