-- Every version of each claim, with the file that starts it and the one that ends it.
WITH by_file AS (
    SELECT *, row_number() OVER (PARTITION BY id, source_file ORDER BY
        coalesce(NOT isnan(quantity) AND quantity >= 0 AND NOT isnan(price) AND price >= 0, false) DESC,
        timestamp DESC NULLS LAST,
        price IS NULL, isnan(price), price DESC,
        quantity IS NULL, isnan(quantity), quantity DESC,
        ndc ASC NULLS LAST, npi ASC NULLS LAST) AS place
    FROM claim_records WHERE id IS NOT NULL
), compared AS (
    SELECT *, lag(source_file) OVER w IS NULL
              OR ndc IS DISTINCT FROM lag(ndc) OVER w OR npi IS DISTINCT FROM lag(npi) OVER w
              OR quantity IS DISTINCT FROM lag(quantity) OVER w OR price IS DISTINCT FROM lag(price) OVER w
              OR timestamp IS DISTINCT FROM lag(timestamp) OVER w AS starts
    FROM by_file WHERE place = 1 WINDOW w AS (PARTITION BY id ORDER BY source_file)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, ndc, npi, quantity, price, timestamp,
       source_file AS from_file, lead(source_file) OVER w AS until_file
FROM compared WHERE starts WINDOW w AS (PARTITION BY id ORDER BY source_file)
