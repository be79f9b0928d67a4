WITH changes AS (
  SELECT docname, list_filter(CAST(json_extract(data, '$.changed') AS JSON[]), lambda c: c ->> 0 = 'rate')[1] AS change
  FROM order_records
  WHERE kind = 'versions' AND ref_doctype = 'Sales Order Item' AND contains(data, '"rate"') AND json_extract(data, '$.changed') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY docname ORDER BY creation, name) = 1
), lines AS (
  SELECT l.parent AS sales_order, l.idx, l.name, l.quotation,
    (l.rate - TRY_CAST(regexp_replace(change ->> 1, '[^0-9.\-]', '', 'g') AS DECIMAL(24, 6))) * l.qty AS value,
    coalesce(l.item_code, '') || ' change from ' || (change ->> 1) || ' to ' || (change ->> 2) AS note
  FROM order_records l LEFT JOIN changes c ON c.docname = l.name WHERE l.kind = 'sales_order_lines'
)
SELECT sales_order, first(quotation ORDER BY idx, name) FILTER (quotation <> '') AS quotation, sum(value) AS amount_update,
  coalesce(string_agg(note, ', ' ORDER BY idx, name), '') AS remark
FROM lines GROUP BY 1 HAVING sum(value) IS NOT NULL
