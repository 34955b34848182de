-- Valid reversed claims, each with the next claim for the same pharmacy, drug and quantity.
WITH valid AS (
    SELECT * FROM claim_records
    WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
      AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
), reversed AS (
    SELECT c.id, c.ndc, c.npi, c.quantity, c.price, r.reversed_at, row_number() OVER () AS place
    FROM valid c JOIN (
        SELECT claim_id, min(timestamp) AS reversed_at FROM claim_reversals
        WHERE claim_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY claim_id
    ) r ON c.id = r.claim_id
), ranked AS (
    SELECT r.place, b.id, b.timestamp, b.price,
           row_number() OVER (PARTITION BY r.place ORDER BY b.timestamp, b.id, b.price) AS rank
    FROM reversed r JOIN valid b
      ON b.npi = r.npi AND b.ndc = r.ndc AND b.quantity = r.quantity AND b.timestamp >= r.reversed_at AND b.id <> r.id
)
SELECT r.id, r.ndc, r.npi, r.quantity, r.price, r.reversed_at,
       b.id AS rebill_id, b.timestamp AS rebilled_at, b.price AS rebill_price
FROM reversed r LEFT JOIN ranked b ON r.place = b.place AND b.rank = 1
