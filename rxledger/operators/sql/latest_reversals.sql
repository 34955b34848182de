-- One current row per reversal id, plus the number of copies.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST,
                                 source_file DESC NULLS LAST, claim_id ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY id) AS copies
    FROM claim_reversals WHERE id IS NOT NULL
)
SELECT id, claim_id, timestamp, source_file, copies FROM ranked WHERE rn = 1
