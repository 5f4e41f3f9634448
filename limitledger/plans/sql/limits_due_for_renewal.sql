-- with: limit_versions, limit_utilisation
-- Current limits expiring within 90 days of their statement date, per customer, beside the
-- customer's total limit and exposure.
WITH due AS (
    SELECT customer_id, amount, CAST(try_strptime(expiry_date, '%Y%m%d') AS DATE) AS expiry,
           date_diff('day', CAST(try_strptime(statement_ymd, '%Y%m%d') AS DATE), CAST(try_strptime(expiry_date, '%Y%m%d') AS DATE)) AS days_left
    FROM limit_versions
    WHERE regexp_matches(expiry_date, '^[0-9]{8}$')
), per_customer AS (
    SELECT customer_id,
           CAST(coalesce(sum(amount) FILTER (WHERE days_left <= 30), 0) AS DECIMAL(24,4)) AS due_30,
           CAST(sum(amount) AS DECIMAL(24,4)) AS due_90,
           count(*) AS lines_due,
           min(expiry) AS first_expiry
    FROM due
    WHERE days_left BETWEEN 0 AND 90
    GROUP BY customer_id
)
SELECT p.*, u.total_limit, u.exposure
FROM per_customer p
LEFT JOIN limit_utilisation u ON p.customer_id IS NOT DISTINCT FROM u.customer_id
