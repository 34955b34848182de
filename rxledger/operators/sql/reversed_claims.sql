-- Claim rows reversed at least once, with their number of reversal pairs.
SELECT c.id, c.ndc, c.npi, c.quantity, c.price, c.timestamp, c.source_file, t.n AS reversals
FROM claim_records c
JOIN (SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id) t
  ON c.id = t.claim_id
