-- Stored per-file totals of re-delivered files against totals recomputed from the claims.
WITH counted AS (
    SELECT c.source_file, c.npi, c.ndc, c.id, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), flagged AS (
    SELECT k.*, coalesce(t.n, 0) AS reversals FROM counted k LEFT JOIN tally t ON k.id = t.claim_id
), fresh AS (
    SELECT source_file, npi, ndc,
           CAST(sum(reversals) AS BIGINT) AS reverted,
           CAST(count(*) FILTER (WHERE reversals = 0) AS BIGINT) AS fills,
           CAST(coalesce(sum(CAST(quantity AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS DOUBLE) AS sum_qty,
           CAST(coalesce(sum(CAST(price AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS DOUBLE) AS total_price
    FROM flagged GROUP BY source_file, npi, ndc
), stored AS (
    SELECT source_file, npi, ndc, CAST(sum(reverted) AS BIGINT) AS reverted, CAST(sum(fills) AS BIGINT) AS fills,
           CAST(sum(CAST(sum_qty AS DECIMAL(38, 10))) AS DOUBLE) AS sum_qty,
           CAST(sum(CAST(total_price AS DECIMAL(38, 10))) AS DOUBLE) AS total_price
    FROM batch_totals WHERE source_file IN (SELECT source_file FROM claim_records)
    GROUP BY source_file, npi, ndc
), joined AS (
    SELECT coalesce(f.source_file, s.source_file) AS source_file, coalesce(f.npi, s.npi) AS npi,
           coalesce(f.ndc, s.ndc) AS ndc, f.source_file IS NOT NULL AS in_new, s.source_file IS NOT NULL AS in_old,
           f.fills AS fills_new, s.fills AS fills_old, f.reverted AS reverted_new, s.reverted AS reverted_old,
           f.sum_qty AS sum_qty_new, s.sum_qty AS sum_qty_old, f.total_price AS total_price_new,
           s.total_price AS total_price_old
    FROM fresh f FULL OUTER JOIN stored s
      ON f.source_file = s.source_file AND f.npi IS NOT DISTINCT FROM s.npi AND f.ndc IS NOT DISTINCT FROM s.ndc
)
SELECT source_file, npi, ndc,
       CASE WHEN NOT in_old THEN 'new' WHEN NOT in_new THEN 'gone'
            WHEN fills_new = fills_old AND reverted_new = reverted_old
             AND abs(sum_qty_new - sum_qty_old) <= 1e-9 * greatest(abs(sum_qty_new), abs(sum_qty_old))
             AND abs(total_price_new - total_price_old) <= 1e-9 * greatest(abs(total_price_new), abs(total_price_old))
            THEN 'same' ELSE 'changed' END AS status,
       fills_new, fills_old, reverted_new, reverted_old, sum_qty_new, sum_qty_old, total_price_new, total_price_old
FROM joined
