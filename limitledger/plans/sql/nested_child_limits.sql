-- with: limit_lines
SELECT customer_id, parent_code, count(*) AS children, CAST(sum(amount) AS DECIMAL(24,4)) AS amount,
       CAST(coalesce(sum(available), 0) AS DECIMAL(24,4)) AS available
FROM limit_lines
WHERE live AND length(limit_id) = 21 AND parent_code <> '000' AND child_code <> '0000'
GROUP BY customer_id, parent_code
