-- Vouchers whose uncancelled debits and credits differ by more than 0.01.
SELECT voucher_type, voucher_no, CAST(SUM(debit) AS DECIMAL(38,6)) AS debit, CAST(SUM(credit) AS DECIMAL(38,6)) AS credit,
       CAST(SUM(debit) - SUM(credit) AS DECIMAL(38,6)) AS difference
FROM gl_lines WHERE NOT is_cancelled GROUP BY voucher_type, voucher_no
HAVING abs(SUM(debit) - SUM(credit)) > 0.01
