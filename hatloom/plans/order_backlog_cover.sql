WITH backlog AS (
  SELECT l.item_code, sum(l.qty - l.delivered_qty) AS undelivered
  FROM order_records l JOIN order_records o ON o.kind = 'sales_orders' AND o.name = l.parent AND o.docstatus = 1
  WHERE l.kind = 'sales_order_lines' AND l.qty > l.delivered_qty GROUP BY 1
), stock AS (
  SELECT item_code, qty_after_transaction AS on_hand FROM stock_ledger
  WHERE warehouse = 'Finished Goods - HHW' AND NOT is_cancelled
  QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY posting_ts DESC, creation DESC, name DESC) = 1
), making AS (
  SELECT production_item AS item_code, sum(qty - produced_qty) AS in_production FROM work_orders
  WHERE docstatus = 1 AND status IN ('Not Started', 'In Process') AND qty > produced_qty GROUP BY 1
)
SELECT item_code, undelivered, coalesce(on_hand, 0) AS on_hand, coalesce(in_production, 0) AS in_production,
  greatest(undelivered - coalesce(on_hand, 0) - coalesce(in_production, 0), 0) AS shortage
FROM backlog LEFT JOIN stock USING (item_code) LEFT JOIN making USING (item_code)
