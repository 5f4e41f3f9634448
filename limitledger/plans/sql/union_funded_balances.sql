-- with: funded_balances
SELECT customer_id, class, balance FROM funded_balances
