-- Per claim drug: pairs, negative lags and min/mean/max lag in seconds.
WITH pairs AS (
    SELECT c.ndc, (epoch_ms(r.timestamp) - epoch_ms(c.timestamp)) // 1000 AS lag
    FROM claim_records c JOIN claim_reversals r ON c.id = r.claim_id
    WHERE c.timestamp IS NOT NULL AND r.timestamp IS NOT NULL
)
SELECT ndc, count(*) AS pairs, count(*) FILTER (WHERE lag < 0) AS negative_pairs,
       min(lag) AS min_lag, avg(lag) AS mean_lag, max(lag) AS max_lag
FROM pairs GROUP BY ndc
