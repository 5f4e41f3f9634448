-- with: limit_versions
SELECT branch, customer_id, family, serial, limit_id, amount, available, reducing_limit FROM limit_versions
