-- Reversed claims of each month by the months until their reversal, with running totals.
WITH counted AS (
    SELECT CAST(date_trunc('month', c.timestamp) AS DATE) AS claim_month, c.price,
           CAST(datediff('month', c.timestamp, r.reversed_at) AS INTEGER) AS months_later
    FROM claim_records c LEFT JOIN (
        SELECT claim_id, min(timestamp) AS reversed_at FROM claim_reversals
        WHERE claim_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY claim_id
    ) r ON c.id = r.claim_id
    WHERE c.timestamp IS NOT NULL AND c.npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL)
      AND c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
), months AS (
    SELECT claim_month, sum(price) AS total FROM counted GROUP BY claim_month
), steps AS (
    SELECT claim_month, months_later, count(*) AS reversed_claims, sum(price) AS reversed_price
    FROM counted WHERE months_later IS NOT NULL GROUP BY claim_month, months_later
), summed AS (
    SELECT *, sum(reversed_price) OVER (PARTITION BY claim_month ORDER BY months_later) AS cum_price FROM steps
)
SELECT claim_month, months_later, reversed_claims, reversed_price, cum_price,
       CASE WHEN total > 0 AND isfinite(cum_price / total) THEN cum_price / total END AS cum_share
FROM summed JOIN months USING (claim_month)
