-- Finished goods above each BOM.
WITH RECURSIVE roots AS (
  SELECT DISTINCT b.bom, b.item FROM bom_lines b JOIN item_master i ON i.name = b.item
  WHERE b.is_active AND b.is_default AND b.docstatus = 1
    AND i.item_group IN ('CAP', 'Trucker Cap', 'Stubby Cooler', 'Bucket Hat')
), edges AS (SELECT DISTINCT bom AS src, bom_no AS dst FROM bom_lines WHERE bom_no IS NOT NULL),
reach(root_bom, bom) AS (
  SELECT bom, bom FROM roots
  UNION
  SELECT r.root_bom, e.dst FROM reach r JOIN edges e ON e.src = r.bom
)
SELECT DISTINCT r.bom AS bom_name, x.item AS top_item FROM reach r JOIN roots x ON x.bom = r.root_bom
