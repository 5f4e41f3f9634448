-- with: source_balances
-- Funded balance per customer and class: source totals added skipping nulls, placeholders dropped.
SELECT customer_id, class, CAST(sum(balance) AS DECIMAL(24,4)) AS balance
FROM source_balances
WHERE source IN ('loan', 'overdraft', 'overdue', 'card')
GROUP BY customer_id, class
HAVING customer_id IS NOT NULL AND customer_id <> '0'
