-- Each stored per-file total with its unrounded unit price.
SELECT *, CASE WHEN sum_qty = 0 OR NOT isfinite(total_price / sum_qty) THEN NULL
               ELSE total_price / sum_qty END AS avg_price
FROM batch_totals
