-- with: funded_balances, source_balances
WITH parts AS (
    SELECT 'funded' AS kind, customer_id, class, balance FROM funded_balances
    UNION ALL
    SELECT 'guarantee', customer_id, class, balance FROM source_balances WHERE source = 'guarantee'
    UNION ALL
    SELECT 'lc', customer_id, class, balance FROM source_balances
    WHERE source = 'lc' AND customer_id IS NOT NULL AND customer_id <> 'null'
)
SELECT customer_id,
       CAST(max(balance) FILTER (WHERE kind = 'funded' AND class = 'revolving') AS DECIMAL(24,4)) AS funded_revolving,
       CAST(max(balance) FILTER (WHERE kind = 'funded' AND class = 'non_revolving') AS DECIMAL(24,4)) AS funded_non_revolving,
       CAST(max(balance) FILTER (WHERE kind = 'funded' AND class = 'other') AS DECIMAL(24,4)) AS funded_other,
       CAST(max(balance) FILTER (WHERE kind = 'guarantee' AND class = 'revolving') AS DECIMAL(24,4)) AS guarantee_revolving,
       CAST(max(balance) FILTER (WHERE kind = 'guarantee' AND class = 'non_revolving') AS DECIMAL(24,4)) AS guarantee_non_revolving,
       CAST(max(balance) FILTER (WHERE kind = 'lc' AND class = 'revolving') AS DECIMAL(24,4)) AS lc_revolving,
       CAST(max(balance) FILTER (WHERE kind = 'lc' AND class = 'non_revolving') AS DECIMAL(24,4)) AS lc_non_revolving
FROM parts GROUP BY customer_id
