WITH contracts AS (
    SELECT close_date, ld_id,
           max(CASE WHEN regexp_matches(overdue_days, '^[0-9]+$') THEN coalesce(TRY_CAST(overdue_days AS HUGEINT), 1000000000) END) AS days,
           coalesce(max(CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END), 0) AS amount
    FROM overdue_archive GROUP BY ALL
),
bucketed AS (
    SELECT *, CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 30 THEN '1-30' WHEN days <= 90 THEN '31-90'
                   WHEN days <= 180 THEN '91-180' WHEN days <= 360 THEN '181-360' ELSE 'over_360' END AS bucket
    FROM contracts
),
closes AS (SELECT close_date, lead(close_date) OVER (ORDER BY close_date) AS next FROM (SELECT DISTINCT close_date FROM overdue_archive) c)
SELECT close_date, from_bucket, to_bucket, count(*) AS contracts, CAST(sum(amount) AS DECIMAL(24,4)) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY close_date, from_bucket) AS rate
FROM (
    SELECT b.close_date, b.bucket AS from_bucket, coalesce(n.bucket, 'left') AS to_bucket, b.amount
    FROM bucketed b JOIN closes c ON c.close_date = b.close_date AND c.next IS NOT NULL
    LEFT JOIN bucketed n ON n.close_date = c.next AND n.ld_id = b.ld_id
) moves
GROUP BY close_date, from_bucket, to_bucket
