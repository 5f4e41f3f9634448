SELECT customer_id, bucket, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS amount
FROM (
    SELECT CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
           CASE WHEN NOT coalesce(regexp_matches(overdue_days, '^[0-9]+$'), false) THEN 'unknown'
                WHEN TRY_CAST(overdue_days AS HUGEINT) <= 30 THEN '1-30'
                WHEN TRY_CAST(overdue_days AS HUGEINT) <= 90 THEN '31-90'
                WHEN TRY_CAST(overdue_days AS HUGEINT) <= 180 THEN '91-180'
                WHEN TRY_CAST(overdue_days AS HUGEINT) <= 360 THEN '181-360'
                ELSE 'over_360' END AS bucket,
           CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END AS amount
    FROM overdue_extract
) o
WHERE customer_id IS NOT NULL AND customer_id <> '0'
GROUP BY customer_id, bucket
