-- with: limit_versions
SELECT customer_id,
       CAST(revolving_limit AS DECIMAL(24,4)) AS revolving_limit,
       CAST(non_revolving_limit AS DECIMAL(24,4)) AS non_revolving_limit,
       CAST(revolving_available AS DECIMAL(24,4)) AS revolving_available,
       CAST(non_revolving_available AS DECIMAL(24,4)) AS non_revolving_available
FROM (
    SELECT * FROM (
SELECT customer_id,
       coalesce(sum(amount), 0),
       0,
       CASE WHEN count(available) = count(*) THEN sum(available) END,
       0
FROM limit_versions WHERE branch = 'card' GROUP BY customer_id
    ) AS t(customer_id, revolving_limit, non_revolving_limit, revolving_available, non_revolving_available)
) x
