-- Per-file quantity counts merged into one count per (ndc, quantity).
WITH bad AS (
    SELECT DISTINCT source_file, id FROM claim_records
    WHERE id IS NOT NULL
      AND NOT (quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
               AND price IS NOT NULL AND NOT isnan(price) AND price >= 0)
), kept AS (
    SELECT * FROM claim_records c
    WHERE quantity IS NOT NULL AND NOT isnan(quantity) AND quantity >= 0
      AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
      AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.source_file = c.source_file AND b.id = c.id)
)
SELECT ndc, quantity + 0.0 AS quantity, count(*) AS cnt_qty_entries FROM kept GROUP BY ndc, quantity + 0.0
