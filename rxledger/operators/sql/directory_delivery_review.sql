-- Pharmacies that a delivered directory adds, removes or moves to other chains, with their billed amounts.
WITH delivered AS (
    SELECT nullif(replace(CASE WHEN c LIKE '"%' THEN c[2:-2] ELSE c END, '""', '"'), '') AS chain,
           nullif(replace(CASE WHEN n LIKE '"%' THEN n[2:-2] ELSE n END, '""', '"'), '') AS npi,
           source_file
    FROM (
        SELECT source_file,
               regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),(.*)$', 1) AS c,
               regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),(.*)$', 2) AS n
        FROM (SELECT source_file, unnest(string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10))[2:]) AS line FROM pharmacy_files)
        WHERE line <> ''
    )
), old AS (
    SELECT npi, coalesce(list_sort(list(DISTINCT chain) FILTER (WHERE chain IS NOT NULL)), []) AS chains
    FROM pharmacy_directory WHERE npi IS NOT NULL GROUP BY npi
), new AS (
    SELECT npi, coalesce(list_sort(list(DISTINCT chain) FILTER (WHERE chain IS NOT NULL)), []) AS chains
    FROM delivered WHERE npi IS NOT NULL GROUP BY npi
), billed AS (
    SELECT c.npi, count(*) AS fills, CAST(sum(CAST(c.price AS DECIMAL(38, 10))) AS DOUBLE) AS total_price
    FROM claim_records c
    WHERE c.quantity IS NOT NULL AND NOT isnan(c.quantity) AND c.quantity >= 0
      AND c.price IS NOT NULL AND NOT isnan(c.price) AND c.price >= 0
      AND NOT EXISTS (SELECT 1 FROM claim_reversals r WHERE r.claim_id = c.id)
    GROUP BY c.npi
), changes AS (
    SELECT coalesce(o.npi, n.npi) AS npi,
           CASE WHEN o.npi IS NULL THEN 'added' WHEN n.npi IS NULL THEN 'removed' ELSE 'moved' END AS change,
           coalesce(o.chains, []) AS old_chains, coalesce(n.chains, []) AS new_chains
    FROM old o FULL JOIN new n ON o.npi = n.npi
    WHERE o.npi IS NULL OR n.npi IS NULL OR o.chains <> n.chains
)
SELECT c.*, coalesce(b.fills, 0) AS fills, coalesce(b.total_price, 0) AS total_price
FROM changes c LEFT JOIN billed b ON c.npi = b.npi
