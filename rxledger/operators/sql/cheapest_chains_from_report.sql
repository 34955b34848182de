-- Per drug, the two lowest stored pharmacy prices as {name, avg_price} records.
WITH priced AS (
    SELECT ndc, npi,
           CASE WHEN abs(avg_price) < 9e5 THEN sign(avg_price) * floor(abs(avg_price) * 1e10 + 0.5) / 1e10
                ELSE avg_price END AS avg_price
    FROM metric_reports
), pairs AS (
    SELECT p.ndc, p.npi, m.chain AS name, p.avg_price
    FROM priced p JOIN (SELECT DISTINCT chain, npi FROM pharmacy_directory) m ON p.npi = m.npi
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ndc, avg_price ORDER BY npi ASC NULLS FIRST, name ASC NULLS FIRST) AS rn
        FROM pairs) WHERE rn = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY avg_price ASC NULLS LAST, npi, name) AS rank FROM firsts
)
SELECT ndc, list({'name': name, 'avg_price': avg_price} ORDER BY rank) AS chain FROM ranked WHERE rank <= 2 GROUP BY ndc
