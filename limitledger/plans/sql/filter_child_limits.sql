-- with: limit_lines
SELECT limit_id, customer_id, child_code, serial, amount, available, reducing_limit
FROM limit_lines
WHERE live AND parent_code = '000'
  AND child_code NOT IN ('0000', '0100', '4200', '8000', '9700', '5900', '5999')
  AND date_time IS NOT NULL AND date_time <> '20250830'
