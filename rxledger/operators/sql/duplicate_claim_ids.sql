-- Claim ids held by two or more rows: rows, files and distinct variants.
SELECT id, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT {'ndc': ndc, 'npi': npi, 'quantity': quantity, 'price': price, 'timestamp': timestamp}) AS variants
FROM claim_records WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
