-- Reversals naming no claim id.
SELECT id, claim_id, timestamp, source_file
FROM claim_reversals r
WHERE NOT EXISTS (SELECT 1 FROM claim_records c WHERE c.id = r.claim_id)
