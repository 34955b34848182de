-- Per delivered file: time range, latest time of earlier files, and rows more than a day older.
WITH files AS (
    SELECT source_file, count(*) AS rows, min(timestamp) AS min_ts, max(timestamp) AS max_ts
    FROM claim_records GROUP BY source_file
), prior AS (
    SELECT *, max(max_ts) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM files
), late AS (
    SELECT c.source_file, count(*) AS late_rows
    FROM claim_records c JOIN prior p ON c.source_file = p.source_file
    WHERE epoch_us(p.prior_max) - epoch_us(c.timestamp) > CAST(86400000000 AS BIGINT)
    GROUP BY c.source_file
)
SELECT p.source_file, p.rows, p.min_ts, p.max_ts, p.prior_max, coalesce(l.late_rows, 0) AS late_rows
FROM prior p LEFT JOIN late l ON p.source_file = l.source_file
