-- with: statement_rows, limit_versions
WITH drawings AS (
    SELECT customer_id, product_code, coalesce(sum(amount), 0) AS drawn
    FROM statement_rows WHERE source IN ('loan', 'guarantee', 'lc') AND copy = 1 AND product_code IS NOT NULL
    GROUP BY ALL
),
granted AS (SELECT customer_id, family AS product_code, amount FROM limit_versions WHERE branch <> 'parent')
SELECT customer_id, product_code, amount AS granted, CAST(coalesce(drawn, 0) AS DECIMAL(24,4)) AS drawn,
       CAST(amount - coalesce(drawn, 0) AS DECIMAL(24,4)) AS headroom,
       CASE WHEN amount IS NOT NULL THEN 'product'
            WHEN customer_id IN (SELECT customer_id FROM limit_versions WHERE branch = 'parent' AND customer_id IS NOT NULL) THEN 'parent'
            ELSE 'none' END AS cover
FROM drawings FULL JOIN granted USING (customer_id, product_code)
WHERE customer_id NOT IN ('0', 'null')
