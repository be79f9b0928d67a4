-- The stock ledger once per entry name.
SELECT DISTINCT ON (name) name, item_code, warehouse, posting_ts, actual_qty, is_cancelled, posting_date,
  voucher_type, voucher_no, voucher_detail_no, qty_after_transaction, valuation_rate, stock_value,
  stock_value_difference, creation
FROM stock_ledger ORDER BY name
