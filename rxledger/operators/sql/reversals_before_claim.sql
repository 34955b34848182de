-- Claim-reversal pairs whose reversal is timed before the claim.
SELECT r.id, r.claim_id, r.timestamp AS reversed_at, c.timestamp AS claimed_at, c.source_file AS claim_file
FROM claim_reversals r JOIN claim_records c ON c.id = r.claim_id
WHERE r.timestamp < c.timestamp
