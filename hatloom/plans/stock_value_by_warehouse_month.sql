-- Month-end stored quantity and value per warehouse and item, through 2026-06.
WITH r AS (SELECT DISTINCT ON (name) * FROM stock_ledger WHERE NOT is_cancelled ORDER BY name),
f AS (
  SELECT item_code, warehouse, min(CAST(date_trunc('month', posting_ts) AS DATE)) AS first
  FROM r GROUP BY item_code, warehouse
), months AS (
  SELECT item_code, warehouse, CAST(unnest(generate_series(first, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM f WHERE first <= DATE '2026-06-01'
), c AS (
  SELECT m.item_code, m.warehouse, m.month, r.qty_after_transaction, r.stock_value,
         row_number() OVER (PARTITION BY m.item_code, m.warehouse, m.month
                            ORDER BY r.posting_ts DESC, r.creation DESC, r.name DESC) AS rn
  FROM months m JOIN r ON r.item_code = m.item_code AND r.warehouse = m.warehouse
                       AND r.posting_ts < m.month + INTERVAL 1 MONTH
)
SELECT warehouse, item_code, month, CAST(qty_after_transaction AS DECIMAL(18,6)) AS qty,
       CAST(stock_value AS DECIMAL(24,6)) AS value
FROM c WHERE rn = 1
