-- with: limit_subtotals
-- Per customer limit summary: the subtotals added up, nulls read as 0.
SELECT customer_id,
       CAST(rl AS DECIMAL(24,4)) AS revolving_limit,
       CAST(nl AS DECIMAL(24,4)) AS non_revolving_limit,
       CAST(rl + nl AS DECIMAL(24,4)) AS total_limit,
       CAST(ra AS DECIMAL(24,4)) AS revolving_available,
       CAST(na AS DECIMAL(24,4)) AS non_revolving_available,
       CAST(ra + na AS DECIMAL(24,4)) AS total_available
FROM (
    SELECT customer_id,
           coalesce(sum(revolving_limit), 0) AS rl, coalesce(sum(non_revolving_limit), 0) AS nl,
           coalesce(sum(revolving_available), 0) AS ra, coalesce(sum(non_revolving_available), 0) AS na
    FROM limit_subtotals GROUP BY customer_id
) totals
