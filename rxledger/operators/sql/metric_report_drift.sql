-- Fresh claim metrics against the stored report, key by key.
WITH counted AS (
    SELECT c.npi, c.ndc, c.id, c.quantity, c.price
    FROM claim_records c
    WHERE c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), tally AS (
    SELECT claim_id, count(*) AS n FROM claim_reversals WHERE claim_id IS NOT NULL GROUP BY claim_id
), flagged AS (
    SELECT k.*, coalesce(t.n, 0) AS reversals FROM counted k LEFT JOIN tally t ON k.id = t.claim_id
), totals AS (
    SELECT npi, ndc, sum(reversals) AS reverted, count(*) FILTER (WHERE reversals = 0) AS fills,
           coalesce(sum(CAST(quantity AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS sum_qty,
           coalesce(sum(CAST(price AS DECIMAL(38, 10))) FILTER (WHERE reversals = 0), 0) AS total_price
    FROM flagged GROUP BY npi, ndc
), unit AS (
    SELECT *, CASE WHEN CAST(sum_qty AS DOUBLE) = 0 THEN NULL
                   ELSE CAST(total_price AS DOUBLE) / CAST(sum_qty AS DOUBLE) END AS u
    FROM totals
), fresh AS (
    SELECT npi, ndc, CAST(reverted AS BIGINT) AS reverted, CAST(fills AS BIGINT) AS fills,
           CAST(total_price AS DOUBLE) AS total_price,
           CASE WHEN u IS NULL OR NOT isfinite(u) THEN NULL
                WHEN abs(u) < 9e5 THEN sign(u) * floor(abs(u) * 1e10 + 0.5) / 1e10 ELSE u END AS avg_price
    FROM unit
), stored AS (
    SELECT npi, ndc, CAST(round(reverted) AS BIGINT) AS reverted, fills, total_price,
           CASE WHEN abs(avg_price) < 9e5 THEN sign(avg_price) * floor(abs(avg_price) * 1e10 + 0.5) / 1e10
                ELSE avg_price END AS avg_price
    FROM metric_reports
), joined AS (
    SELECT coalesce(f.npi, s.npi) AS npi, coalesce(f.ndc, s.ndc) AS ndc, f.npi IS NOT NULL AS in_new,
           s.npi IS NOT NULL AS in_old,
           f.reverted AS reverted_new, s.reverted AS reverted_old, f.fills AS fills_new, s.fills AS fills_old,
           f.total_price AS total_price_new, s.total_price AS total_price_old,
           f.avg_price AS avg_price_new, s.avg_price AS avg_price_old
    FROM fresh f FULL OUTER JOIN stored s ON f.npi IS NOT DISTINCT FROM s.npi AND f.ndc IS NOT DISTINCT FROM s.ndc
)
SELECT npi, ndc,
       CASE WHEN NOT in_old THEN 'new' WHEN NOT in_new THEN 'gone'
            WHEN reverted_new IS NOT DISTINCT FROM reverted_old AND fills_new IS NOT DISTINCT FROM fills_old
             AND ((total_price_new IS NULL AND total_price_old IS NULL)
                  OR abs(total_price_new - total_price_old) <= 1e-9 * greatest(abs(total_price_new), abs(total_price_old)))
             AND ((avg_price_new IS NULL AND avg_price_old IS NULL)
                  OR abs(avg_price_new - avg_price_old) <= 1e-9 * greatest(abs(avg_price_new), abs(avg_price_old)))
            THEN 'same' ELSE 'changed' END AS status,
       reverted_new, reverted_old, fills_new, fills_old, total_price_new, total_price_old, avg_price_new, avg_price_old
FROM joined
