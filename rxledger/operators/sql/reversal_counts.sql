-- Per claim_id: reversal rows, distinct reversal ids, first and last time.
SELECT claim_id, count(*) AS rows, count(DISTINCT id) AS reversal_ids,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM claim_reversals GROUP BY claim_id
