-- with: union_funded_balances, guarantee_balances, lc_balances, overdue_ageing
WITH parts AS (
    SELECT customer_id, balance AS funded, 0 AS guarantee, 0 AS lc, 0 AS overdue, NULL AS bucket FROM union_funded_balances
    UNION ALL SELECT customer_id, 0, balance, 0, 0, NULL FROM guarantee_balances
    UNION ALL SELECT customer_id, 0, 0, balance, 0, NULL FROM lc_balances
    UNION ALL SELECT customer_id, 0, 0, 0, amount, bucket FROM overdue_ageing
),
customers AS (
    SELECT customer_id, sum(funded) AS funded, sum(guarantee) AS guarantee, sum(lc) AS lc, sum(overdue) AS overdue,
           CASE WHEN bool_or(bucket = 'over_360') THEN 'over_360' WHEN bool_or(bucket = '181-360') THEN '181-360'
                WHEN bool_or(bucket = '91-180') THEN '91-180' WHEN bool_or(bucket = '31-90') THEN '31-90'
                WHEN bool_or(bucket = '1-30') THEN '1-30' WHEN bool_or(bucket = 'unknown') THEN 'unknown' ELSE 'none' END AS bucket
    FROM parts WHERE customer_id NOT IN ('0', 'null') GROUP BY customer_id
),
buckets AS (
    SELECT bucket, count(*) AS customers, coalesce(sum(overdue), 0) AS overdue, coalesce(sum(funded), 0) AS funded,
           coalesce(sum(guarantee), 0) AS guarantee, coalesce(sum(lc), 0) AS lc
    FROM customers GROUP BY bucket
)
SELECT bucket, customers, CAST(overdue AS DECIMAL(24,4)) AS overdue, CAST(funded AS DECIMAL(24,4)) AS funded,
       CAST(guarantee AS DECIMAL(24,4)) AS guarantee, CAST(lc AS DECIMAL(24,4)) AS lc,
       CAST(funded + guarantee + lc AS DOUBLE) / nullif(CAST(sum(funded + guarantee + lc) OVER () AS DOUBLE), 0) AS share
FROM buckets
