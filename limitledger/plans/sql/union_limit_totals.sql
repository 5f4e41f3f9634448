-- with: limit_subtotals
SELECT customer_id,
       CAST(coalesce(sum(revolving_limit), 0) AS DECIMAL(24,4)) AS revolving_limit,
       CAST(coalesce(sum(non_revolving_limit), 0) AS DECIMAL(24,4)) AS non_revolving_limit,
       CAST(coalesce(sum(revolving_available), 0) AS DECIMAL(24,4)) AS revolving_available,
       CAST(coalesce(sum(non_revolving_available), 0) AS DECIMAL(24,4)) AS non_revolving_available
FROM limit_subtotals GROUP BY customer_id
