-- Stock on hand at each stand-alone submitted material issue.
WITH req AS (
  SELECT name AS request, item_code, s_warehouse AS warehouse, qty AS required, posting_ts AS "at"
  FROM stock_entry_lines WHERE docstatus = 1 AND stock_entry_type = 'Material Issue' AND work_order IS NULL
), hit AS (
  SELECT r.request, l.qty_after_transaction AS q,
         row_number() OVER (PARTITION BY r.request ORDER BY l.posting_ts DESC, l.creation DESC, l.name DESC) AS rn
  FROM req r JOIN stock_ledger l
    ON l.item_code = r.item_code AND l.warehouse = r.warehouse AND l.posting_ts <= r."at" AND NOT l.is_cancelled
), x AS (
  SELECT r.*, COALESCE(h.q, 0) AS avail, (r.item_code IS NULL OR r.warehouse IS NULL OR r."at" IS NULL) AS err
  FROM req r LEFT JOIN (SELECT * FROM hit WHERE rn = 1) h ON h.request = r.request
)
SELECT request, item_code, warehouse, "at", CAST(required AS DECIMAL(18,6)) AS required,
  CASE WHEN err THEN NULL ELSE CAST(avail AS DECIMAL(18,6)) END AS available,
  CASE WHEN err THEN NULL WHEN required > avail THEN CAST(required - avail AS DECIMAL(19,6))
       ELSE CAST(0 AS DECIMAL(19,6)) END AS shortage,
  CASE WHEN err THEN 'ERROR' WHEN required > avail THEN 'INSUFFICIENT' ELSE 'OK' END AS status
FROM x
