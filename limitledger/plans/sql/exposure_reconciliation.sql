-- with: statement_rows, product_classes, limit_summary
WITH classed AS (
    SELECT r.*, coalesce(p.class, CASE r.source WHEN 'loan' THEN 'other' ELSE 'revolving' END) AS class
    FROM statement_rows r LEFT JOIN product_classes p ON p.code = r.product_code
),
grouped AS (
    SELECT *, source NOT IN ('overdraft', 'card')
              AND count(*) OVER (PARTITION BY source, customer_id, class) > count(amount) OVER (PARTITION BY source, customer_id, class) AS voided
    FROM classed
)
SELECT source, reason, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS amount
FROM (
    SELECT source, amount,
           CASE WHEN amount IS NULL THEN 'unreadable'
                WHEN copy > 1 THEN 'repeat'
                WHEN source IN ('overdraft', 'card') AND amount <= 0 THEN 'not_debt'
                WHEN source <> 'guarantee' AND coalesce(customer_id = CASE source WHEN 'lc' THEN 'null' ELSE '0' END, true) THEN 'no_customer'
                WHEN class = 'other' THEN 'other_class'
                WHEN voided THEN 'voided'
                WHEN NOT EXISTS (SELECT 1 FROM limit_summary s WHERE s.customer_id IS NOT DISTINCT FROM g.customer_id) THEN 'no_limit'
                ELSE 'reported' END AS reason
    FROM grouped g
) reasoned
GROUP BY source, reason
