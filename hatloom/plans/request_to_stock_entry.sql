SELECT r.request, r.name AS request_line, r.idx, r.item_code, r.uom,
  CASE r.material_request_type WHEN 'Customer Provided' THEN 'Material Receipt' ELSE 'Material Transfer for Manufacture' END AS purpose,
  CASE WHEN r.conversion_factor <> 0 THEN (r.stock_qty - r.ordered_qty) / r.conversion_factor END AS qty,
  CASE WHEN r.material_request_type <> 'Customer Provided' THEN r.from_warehouse END AS s_warehouse,
  CASE WHEN r.material_request_type <> 'Material Issue' THEN r.warehouse END AS t_warehouse,
  r.material_request_type = 'Customer Provided' AS allow_zero_valuation_rate,
  r.job_card, c.bom_no, c.for_quantity AS fg_completed_qty
FROM factory_records r LEFT JOIN order_records c ON c.kind = 'job_cards' AND c.name = r.job_card
WHERE r.kind = 'material_request_lines' AND r.docstatus = 1 AND r.ordered_qty < r.stock_qty
  AND r.material_request_type <> 'Purchase'
