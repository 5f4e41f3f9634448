-- with: product_limit_coverage, limit_lines
WITH lines AS (SELECT *, child_code AS product_code FROM limit_lines WHERE length(limit_id) = 21 AND parent_code = '000'),
expired AS (
    SELECT customer_id, product_code, CAST(try_strptime(expiry_date, '%Y%m%d') AS DATE) AS expired_on, max(amount) AS expired_amount
    FROM lines
    WHERE amount > 0 AND regexp_matches(expiry_date, '^[0-9]{8}$') AND try_strptime(expiry_date, '%Y%m%d') IS NOT NULL AND expiry_date < statement_ymd
    GROUP BY ALL
)
SELECT customer_id, product_code, drawn, cover, expired_on, expired_amount
FROM product_limit_coverage c JOIN expired e USING (customer_id, product_code)
WHERE drawn > 0
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.live AND l.customer_id = c.customer_id AND l.product_code = c.product_code)
QUALIFY row_number() OVER (PARTITION BY customer_id, product_code ORDER BY expired_on DESC) = 1
