-- Every path from each active default submitted BOM through bom_no links.
WITH RECURSIVE heads AS (SELECT bom, min(item) AS item FROM bom_lines GROUP BY bom),
roots AS (SELECT DISTINCT bom FROM bom_lines WHERE is_active AND is_default AND docstatus = 1),
edges AS (SELECT bom AS src, bom_no AS dst, item_code FROM bom_lines WHERE bom_no IS NOT NULL),
walk(root_bom, bom, item_code, depth, path) AS (
  SELECT r.bom, r.bom, h.item, 0, [r.bom] FROM roots r LEFT JOIN heads h ON h.bom = r.bom
  UNION ALL
  SELECT w.root_bom, e.dst, e.item_code, w.depth + 1, list_append(w.path, e.dst)
  FROM walk w JOIN edges e ON e.src = w.bom
  WHERE NOT list_contains(w.path, e.dst) AND w.depth < 50
)
SELECT root_bom, bom, item_code, depth, path FROM walk
