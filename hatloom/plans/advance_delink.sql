WITH advances AS (
  SELECT parent AS name, allocated_amount, allocated_amount <> 0 AND NOT EXISTS (
    FROM payment_records d WHERE d.kind = 'deleted_vouchers' AND d.voucher_type = a.reference_type AND d.voucher_no = a.reference_name
  ) AS keep
  FROM payment_records a WHERE kind = 'invoice_advances'
)
SELECT a.name, count(*) FILTER (keep) AS kept, count(*) FILTER (NOT keep) AS removed,
  coalesce(sum(allocated_amount) FILTER (keep), 0) AS total_advance, any_value(i.total_advance) AS old_total_advance
FROM advances a JOIN invoices i USING (name) GROUP BY a.name
