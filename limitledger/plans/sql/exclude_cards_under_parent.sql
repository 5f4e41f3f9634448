-- with: limit_lines
SELECT limit_id, customer_id, child_code, serial, amount, available, reducing_limit
FROM limit_lines c
WHERE live AND parent_code = '000' AND child_code IN ('0100', '4200')
  AND NOT EXISTS (SELECT 1 FROM limit_lines p
                  WHERE p.live AND p.parent_code <> '000' AND p.child_code = '0000'
                    AND p.customer_id IS NOT DISTINCT FROM c.customer_id)
