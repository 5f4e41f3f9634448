-- with: limit_versions
SELECT customer_id,
       CAST(revolving_limit AS DECIMAL(24,4)) AS revolving_limit,
       CAST(non_revolving_limit AS DECIMAL(24,4)) AS non_revolving_limit,
       CAST(revolving_available AS DECIMAL(24,4)) AS revolving_available,
       CAST(non_revolving_available AS DECIMAL(24,4)) AS non_revolving_available
FROM (
    SELECT * FROM (
SELECT customer_id,
       CASE WHEN count(*) FILTER (WHERE reducing_limit IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE reducing_limit = 'N'), 0) END,
       CASE WHEN count(*) FILTER (WHERE reducing_limit IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE reducing_limit = 'Y'), 0) END,
       coalesce(sum(available) FILTER (WHERE reducing_limit = 'N'), 0),
       greatest(0, coalesce(sum(available) FILTER (WHERE reducing_limit = 'Y'), 0))
FROM limit_versions WHERE branch = 'child' GROUP BY customer_id
    ) AS t(customer_id, revolving_limit, non_revolving_limit, revolving_available, non_revolving_available)
) x
