-- Stock movements with ledger quantities, values and finished good.
WITH RECURSIVE roots AS (
  SELECT DISTINCT b.bom, b.item FROM bom_lines b JOIN item_master i ON i.name = b.item
  WHERE b.is_active AND b.is_default AND b.docstatus = 1
    AND i.item_group IN ('CAP', 'Trucker Cap', 'Stubby Cooler', 'Bucket Hat')
), edges AS (SELECT DISTINCT bom AS src, bom_no AS dst FROM bom_lines WHERE bom_no IS NOT NULL),
reach(root_bom, bom) AS (
  SELECT bom, bom FROM roots
  UNION
  SELECT r.root_bom, e.dst FROM reach r JOIN edges e ON e.src = r.bom
), subjects AS (SELECT DISTINCT r.bom AS bom_name, x.item AS top_item FROM reach r JOIN roots x ON x.bom = r.root_bom),
wo_top AS (SELECT w.name AS work_order, s.top_item FROM work_orders w JOIN subjects s ON s.bom_name = w.bom_no),
tops AS (SELECT DISTINCT top_item FROM subjects),
lines AS (
  SELECT * FROM stock_entry_lines
  WHERE docstatus = 1 AND posting_date BETWEEN DATE '1000-01-01' AND DATE '9999-12-31'
    AND stock_entry_type IN ('Material Receipt', 'Material Issue', 'Material Transfer',
                             'Material Transfer for Manufacture', 'Manufacture', 'Repack')
), j AS (
  SELECT l.stock_entry, l.name AS detail, l.posting_date, l.stock_entry_type, l.work_order, l.item_code,
         g.warehouse, g.actual_qty, g.stock_value_difference, g.qty_after_transaction, g.stock_value,
         COALESCE(g.warehouse = l.s_warehouse, false) AS is_out, COALESCE(g.warehouse = l.t_warehouse, false) AS is_in
  FROM lines l LEFT JOIN stock_ledger g ON g.voucher_detail_no = l.name AND g.item_code = l.item_code
)
SELECT j.stock_entry, j.detail, j.posting_date, j.stock_entry_type, j.work_order, j.item_code, j.warehouse,
  CAST(ROUND(CASE WHEN is_in THEN actual_qty ELSE 0 END, 3) AS DECIMAL(38,3)) AS in_qty,
  CAST(ROUND(CASE WHEN is_out THEN abs(actual_qty) ELSE 0 END, 3) AS DECIMAL(38,3)) AS out_qty,
  CAST(ROUND(CASE WHEN is_in THEN stock_value_difference ELSE 0 END, 2) AS DECIMAL(38,2)) AS in_value,
  CAST(ROUND(CASE WHEN is_out THEN abs(stock_value_difference) ELSE 0 END, 2) AS DECIMAL(38,2)) AS out_value,
  CAST(ROUND(qty_after_transaction, 3) AS DECIMAL(38,3)) AS balance_qty,
  CAST(ROUND(stock_value, 2) AS DECIMAL(38,2)) AS balance_value,
  COALESCE(w.top_item, t.top_item) AS top_item
FROM j LEFT JOIN wo_top w ON w.work_order = j.work_order LEFT JOIN tops t ON t.top_item = j.item_code
