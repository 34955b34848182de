-- Claims with drug and pharmacy codes in standard form.
WITH trimmed AS (
    SELECT *, regexp_replace(ndc, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS n, regexp_replace(npi, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS p FROM claim_records
), fixed AS (
    SELECT *, CASE WHEN regexp_full_match(n, '[0-9]{5}-[0-9]{4}-[0-9]{2}') THEN replace(n, '-', '') ELSE n END AS ndc2,
           CASE WHEN regexp_full_match(p, '[0-9]{1,9}') THEN lpad(p, 10, '0') ELSE p END AS npi2
    FROM trimmed
), listed AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(p, '[0-9]{1,9}') THEN lpad(p, 10, '0') ELSE p END AS npi
    FROM (SELECT regexp_replace(npi, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS p FROM pharmacy_directory) WHERE p IS NOT NULL
)
SELECT id, ndc2 AS ndc, npi2 AS npi, quantity, price, timestamp, source_file,
       ndc2 IS DISTINCT FROM ndc OR npi2 IS DISTINCT FROM npi AS repaired,
       coalesce(npi2 IN (SELECT npi FROM listed), false) AS listed
FROM fixed
