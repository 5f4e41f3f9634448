-- with: limit_lines
SELECT limit_id, liability_number, txn_date, expiry_date, reducing_limit, statement_ymd, amount, available
FROM limit_lines WHERE live
