-- Claim metrics before and after the reversal files that the reversals table does not hold yet.
WITH delivered AS (
    SELECT json_extract_string(e, '$.claim_id') AS claim_id
    FROM (SELECT unnest(from_json(body, '["JSON"]')) AS e FROM reversal_batches
          WHERE source_file NOT IN (SELECT source_file FROM claim_reversals WHERE source_file IS NOT NULL))
), tally AS (
    SELECT claim_id, count(*) FILTER (WHERE fresh = 0) AS n_old, count(*) AS n_new
    FROM (SELECT claim_id, 0 AS fresh FROM claim_reversals UNION ALL SELECT claim_id, 1 FROM delivered)
    WHERE claim_id IS NOT NULL GROUP BY claim_id
), counted AS (
    SELECT c.npi, c.ndc, c.quantity, c.price, coalesce(n_old, 0) AS n_old, coalesce(n_new, 0) AS n_new
    FROM claim_records c LEFT JOIN tally t ON c.id = t.claim_id
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), totals AS (
    SELECT npi, ndc, sum(n_old) AS reverted_old, sum(n_new) AS reverted_new,
           count(*) FILTER (WHERE n_old = 0) AS fills_old, count(*) FILTER (WHERE n_new = 0) AS fills_new,
           coalesce(sum(price) FILTER (WHERE n_old = 0), 0) AS total_price_old,
           coalesce(sum(price) FILTER (WHERE n_new = 0), 0) AS total_price_new,
           coalesce(sum(quantity) FILTER (WHERE n_old = 0), 0) AS qty_old,
           coalesce(sum(quantity) FILTER (WHERE n_new = 0), 0) AS qty_new
    FROM counted GROUP BY npi, ndc
)
SELECT npi, ndc, CAST(reverted_old AS BIGINT) AS reverted_old, CAST(reverted_new AS BIGINT) AS reverted_new,
       fills_old, fills_new, total_price_old, total_price_new,
       CASE WHEN qty_old > 0 THEN floor(total_price_old / qty_old * 1e10 + 0.5) / 1e10 END AS avg_price_old,
       CASE WHEN qty_new > 0 THEN floor(total_price_new / qty_new * 1e10 + 0.5) / 1e10 END AS avg_price_new
FROM totals WHERE reverted_new > reverted_old
