-- with: limit_lines
SELECT limit_id, customer_id, parent_code, serial, amount, available, reducing_limit
FROM limit_lines WHERE live AND parent_code <> '000' AND child_code = '0000'
