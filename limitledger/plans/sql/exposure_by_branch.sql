-- with: balance_lines
SELECT branch, class, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS balance
FROM balance_lines
WHERE source IN ('loan', 'overdraft', 'overdue', 'card') AND customer_id IS NOT NULL AND customer_id <> '0'
GROUP BY branch, class
