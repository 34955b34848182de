-- Pharmacies listed under two or more distinct chain names.
SELECT npi, list_sort(list(DISTINCT chain)) AS chains
FROM pharmacy_directory WHERE chain IS NOT NULL
GROUP BY npi HAVING count(DISTINCT chain) >= 2
