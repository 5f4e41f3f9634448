-- with: limit_versions
SELECT customer_id,
       CAST(revolving_limit AS DECIMAL(24,4)) AS revolving_limit,
       CAST(non_revolving_limit AS DECIMAL(24,4)) AS non_revolving_limit,
       CAST(revolving_available AS DECIMAL(24,4)) AS revolving_available,
       CAST(non_revolving_available AS DECIMAL(24,4)) AS non_revolving_available
FROM (
    SELECT * FROM (
SELECT customer_id,
       coalesce(sum(amount) FILTER (WHERE reducing_limit = 'N'), 0) AS revolving_limit,
       coalesce(sum(amount) FILTER (WHERE reducing_limit = 'Y'), 0) AS non_revolving_limit,
       CASE WHEN count(*) = count(*) FILTER (WHERE reducing_limit = 'N' AND available IS NOT NULL)
            THEN greatest(0, coalesce(sum(available), 0)) ELSE 0 END AS revolving_available,
       greatest(0, coalesce(sum(available) FILTER (WHERE reducing_limit = 'Y'), 0)) AS non_revolving_available
FROM limit_versions WHERE branch = 'parent' GROUP BY customer_id
    ) AS t(customer_id, revolving_limit, non_revolving_limit, revolving_available, non_revolving_available)
) x
