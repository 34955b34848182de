-- Per delivered file: rows, invalid rows, quarantined rows and unlisted invalid rows.
WITH flagged AS (
    SELECT source_file,
           NOT (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
                AND price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS bad,
           coalesce(npi IN (SELECT npi FROM pharmacy_directory WHERE npi IS NOT NULL), false) AS listed
    FROM claim_records
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE bad) AS invalid,
       count(*) FILTER (WHERE bad AND listed) AS quarantined,
       count(*) FILTER (WHERE bad AND NOT listed) AS unlisted_invalid
FROM flagged GROUP BY source_file
