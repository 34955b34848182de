-- Every claim row paired with its reversals; unpaired claim rows once with reverted 0.
SELECT c.id, c.ndc, c.npi, c.quantity, c.price, c.timestamp, c.source_file,
       CAST(CASE WHEN r.claim_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS reverted
FROM claim_records c
LEFT JOIN (SELECT claim_id FROM claim_reversals WHERE claim_id IS NOT NULL) r ON c.id = r.claim_id
