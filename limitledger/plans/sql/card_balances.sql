-- with: source_balances
SELECT customer_id, class, CAST(balance AS DECIMAL(24,4)) AS balance FROM source_balances WHERE source = 'card'
