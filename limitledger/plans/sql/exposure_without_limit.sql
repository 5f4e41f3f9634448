-- with: limit_summary, funded_balances, source_balances
WITH parts AS (
    SELECT 'funded' AS kind, customer_id, balance FROM funded_balances
    UNION ALL SELECT 'guarantee', customer_id, balance FROM source_balances WHERE source = 'guarantee'
    UNION ALL SELECT 'lc', customer_id, balance FROM source_balances
              WHERE source = 'lc' AND customer_id IS NOT NULL AND customer_id <> 'null'
)
SELECT customer_id,
       CAST(sum(balance) FILTER (WHERE kind = 'funded') AS DECIMAL(24,4)) AS funded,
       CAST(sum(balance) FILTER (WHERE kind = 'guarantee') AS DECIMAL(24,4)) AS guarantee,
       CAST(sum(balance) FILTER (WHERE kind = 'lc') AS DECIMAL(24,4)) AS lc
FROM parts p
WHERE NOT EXISTS (SELECT 1 FROM limit_summary s WHERE s.customer_id IS NOT DISTINCT FROM p.customer_id)
GROUP BY customer_id
