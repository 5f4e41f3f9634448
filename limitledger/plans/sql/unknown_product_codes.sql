WITH rows AS (
    SELECT 'loan' AS source, limit_refference AS reference,
           CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END AS amount
    FROM loan_extract
    UNION ALL
    SELECT 'guarantee', limit_reference,
           CASE WHEN regexp_matches(giatri_con_lai_quydoi, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(giatri_con_lai_quydoi) AS DECIMAL(24,4)) END
    FROM guarantee_extract
    UNION ALL
    SELECT 'lc', credit_line, TRY_CAST(CASE contract_ccy WHEN 'USD' THEN a * 26000 WHEN 'EUR' THEN a * 31000 ELSE a END AS DECIMAL(24,4))
    FROM (SELECT *, CASE WHEN regexp_matches(os_lc_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(os_lc_amount) AS DECIMAL(24,4)) END AS a
          FROM lc_extract) l
), coded AS (
    SELECT *, CASE WHEN length(reference) = 7 THEN substr(reference, 1, 4)
                   WHEN length(reference) = 9 THEN substr(reference, 3, 4) END AS product_code
    FROM rows
)
SELECT source, reference, product_code, CASE WHEN source = 'loan' THEN 'other' ELSE 'revolving' END AS class,
       count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS amount
FROM coded
WHERE product_code IS NULL OR product_code NOT IN (
    '1000','1100','1200','1300','1400','1500','1600','1700','3000','3500','4000','4200','4600','4700','4800',
    '6000','6100','6200','6300','6400','6500','6600','6700','6800','6900','7000','7100','7200','7300','7400','7500',
    '2000','2100','2200','2300','2400','2500','2600','2700','3100','3600','5000','5100','5200',
    '8000','8100','8200','8300','8400','8500','8600','8700','8800','8900','9000','9100','9200','9300','9400','9500','9700')
GROUP BY source, reference, product_code
