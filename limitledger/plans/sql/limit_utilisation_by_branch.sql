-- with: limit_utilisation, statement_rows
WITH main AS (
    SELECT customer_id, branch
    FROM (SELECT customer_id, branch, coalesce(sum(amount), 0) AS held FROM statement_rows
          WHERE source = 'loan' AND copy = 1 AND branch IS NOT NULL AND customer_id <> '0' GROUP BY ALL) h
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY held DESC, branch) = 1
)
SELECT branch, count(*) AS customers, CAST(sum(total_limit) AS DECIMAL(24,4)) AS total_limit, CAST(sum(exposure) AS DECIMAL(24,4)) AS exposure,
       CASE WHEN sum(total_limit) <> 0 THEN CAST(sum(exposure) AS DOUBLE) / CAST(sum(total_limit) AS DOUBLE) END AS utilisation,
       CAST(sum(total_limit) - sum(exposure) AS DECIMAL(24,4)) AS headroom
FROM limit_utilisation LEFT JOIN main USING (customer_id)
GROUP BY branch
