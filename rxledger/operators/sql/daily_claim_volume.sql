-- Per calendar day: rows, valid and invalid rows, distinct ids and pharmacies, valid price total.
WITH flagged AS (
    SELECT CAST(timestamp AS DATE) AS day, id, npi,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
           (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
            AND price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS ok
    FROM claim_records
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE ok) AS valid_rows, count(*) FILTER (WHERE NOT ok) AS invalid_rows,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT npi) AS distinct_pharmacies,
       CAST(coalesce(sum(CASE WHEN ok THEN CAST(price AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS total_price
FROM flagged GROUP BY day
