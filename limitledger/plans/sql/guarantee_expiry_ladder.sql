-- Remaining guarantee value by expiry month and class; unknown product codes are revolving.
WITH g AS (
    SELECT coalesce(CASE WHEN regexp_matches(expiry_date, '^[0-9]{8}$') THEN strftime(try_strptime(expiry_date, '%Y%m%d'), '%Y%m') END, 'none') AS expiry_month,
           CASE WHEN length(limit_reference) = 7 THEN substr(limit_reference, 1, 4)
                WHEN length(limit_reference) = 9 THEN substr(limit_reference, 3, 4) END AS product_code,
           CASE WHEN regexp_matches(giatri_con_lai_quydoi, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(giatri_con_lai_quydoi) AS DECIMAL(24,4)) END AS amount
    FROM guarantee_extract
)
SELECT expiry_month,
       CASE WHEN product_code IN ('2000','2100','2200','2300','2400','2500','2600','2700','3100','3600','5000','5100','5200',
                                  '8000','8100','8200','8300','8400','8500','8600','8700','8800','8900','9000','9100','9200','9300','9400','9500','9700') THEN 'non_revolving'
            ELSE 'revolving' END AS class,
       count(*) AS guarantees,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS remaining,
       count(*) - count(amount) AS unreadable
FROM g
GROUP BY ALL
