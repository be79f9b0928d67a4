SELECT a.parent AS invoice, a.idx, a.reference_type, a.reference_name, a.reference_row, a.allocated_amount, a.ref_exchange_rate AS exchange_rate,
  CASE WHEN i.conversion_rate <> 1 AND i.party_account_currency = i.currency
    THEN round(a.allocated_amount * (a.ref_exchange_rate - i.conversion_rate), 2) ELSE 0 END AS exchange_gain_loss
FROM payment_records a JOIN invoices i ON i.name = a.parent WHERE a.kind = 'invoice_advances'
