-- with: limit_summary, funded_balances, source_balances
SELECT s.customer_id, s.revolving_limit, s.non_revolving_limit, s.total_limit,
       f.non_revolving AS funded_non_revolving, f.revolving AS funded_revolving,
       g.non_revolving AS guarantee_non_revolving, g.revolving AS guarantee_revolving,
       l.non_revolving AS lc_non_revolving, l.revolving AS lc_revolving
FROM limit_summary s
LEFT JOIN (SELECT customer_id,
                  max(balance) FILTER (WHERE class = 'revolving') AS revolving,
                  max(balance) FILTER (WHERE class = 'non_revolving') AS non_revolving
           FROM funded_balances GROUP BY customer_id) f
       ON f.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN (SELECT customer_id,
                  CAST(max(balance) FILTER (WHERE class = 'revolving') AS DECIMAL(24,4)) AS revolving,
                  CAST(max(balance) FILTER (WHERE class = 'non_revolving') AS DECIMAL(24,4)) AS non_revolving
           FROM source_balances WHERE source = 'guarantee' GROUP BY customer_id) g
       ON g.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN (SELECT customer_id,
                  CAST(max(balance) FILTER (WHERE class = 'revolving') AS DECIMAL(24,4)) AS revolving,
                  CAST(max(balance) FILTER (WHERE class = 'non_revolving') AS DECIMAL(24,4)) AS non_revolving
           FROM source_balances WHERE source = 'lc' AND customer_id IS NOT NULL AND customer_id <> 'null'
           GROUP BY customer_id) l
       ON l.customer_id IS NOT DISTINCT FROM s.customer_id
