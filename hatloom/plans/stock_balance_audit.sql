-- Ledger rows whose stored balance differs from the previous stored balance plus the quantity.
WITH r AS (SELECT DISTINCT ON (name) * FROM stock_ledger ORDER BY name),
p AS (
  SELECT *, lag(qty_after_transaction) OVER (PARTITION BY item_code, warehouse ORDER BY posting_ts, creation, name) AS prev
  FROM r
)
SELECT name, item_code, warehouse, posting_ts, qty_after_transaction AS stored_qty,
       CAST(prev + actual_qty AS DECIMAL(38,6)) AS expected_qty
FROM p WHERE prev IS NOT NULL AND qty_after_transaction <> prev + actual_qty
