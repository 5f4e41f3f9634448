-- with: limit_versions
-- Parent, stand-alone and card subtotals per customer, stacked.
SELECT customer_id,
       coalesce(sum(amount) FILTER (WHERE reducing_limit = 'N'), 0) AS revolving_limit,
       coalesce(sum(amount) FILTER (WHERE reducing_limit = 'Y'), 0) AS non_revolving_limit,
       CASE WHEN count(*) = count(*) FILTER (WHERE reducing_limit = 'N' AND available IS NOT NULL)
            THEN greatest(0, coalesce(sum(available), 0)) ELSE 0 END AS revolving_available,
       greatest(0, coalesce(sum(available) FILTER (WHERE reducing_limit = 'Y'), 0)) AS non_revolving_available
FROM limit_versions WHERE branch = 'parent' GROUP BY customer_id
UNION ALL
SELECT customer_id,
       CASE WHEN count(*) FILTER (WHERE reducing_limit IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE reducing_limit = 'N'), 0) END,
       CASE WHEN count(*) FILTER (WHERE reducing_limit IS NULL) > 0 THEN NULL
            ELSE coalesce(sum(amount) FILTER (WHERE reducing_limit = 'Y'), 0) END,
       coalesce(sum(available) FILTER (WHERE reducing_limit = 'N'), 0),
       greatest(0, coalesce(sum(available) FILTER (WHERE reducing_limit = 'Y'), 0))
FROM limit_versions WHERE branch = 'child' GROUP BY customer_id
UNION ALL
SELECT customer_id,
       coalesce(sum(amount), 0),
       0,
       CASE WHEN count(available) = count(*) THEN sum(available) END,
       0
FROM limit_versions WHERE branch = 'card' GROUP BY customer_id
