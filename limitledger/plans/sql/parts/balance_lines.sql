-- Balance rows of the six sources in one shape: loans de-duplicated on their six columns,
-- overdraft and card balances as positive debts, classes from the product code.
WITH coded AS (
    SELECT 'loan' AS source, customer_id, amount, txn_date, co_code AS branch, limit_refference AS reference
    FROM (SELECT DISTINCT txn_date,
                 CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
                 co_code, limit_refference, ld_id,
                 CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END AS amount
          FROM loan_extract) d
    UNION ALL
    SELECT 'overdraft',
           CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END,
           -(CASE WHEN regexp_matches(working_balance, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(working_balance) AS DECIMAL(24,4)) END),
           mov_date, co_code, NULL
    FROM overdraft_extract
    UNION ALL
    SELECT 'overdue',
           CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END,
           CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END,
           txn_date, co_code, NULL
    FROM overdue_extract
    UNION ALL
    SELECT 'card',
           CASE WHEN regexp_matches(cif, '^[0-9]+$') THEN regexp_replace(cif, '^0+([0-9])', '\1') ELSE cif END,
           -(CASE WHEN regexp_matches(current_bal, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(current_bal) AS DECIMAL(24,4)) END),
           txn_date, branch_code_t24, NULL
    FROM card_extract
    UNION ALL
    SELECT 'guarantee',
           CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END,
           CASE WHEN regexp_matches(giatri_con_lai_quydoi, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(giatri_con_lai_quydoi) AS DECIMAL(24,4)) END,
           txn_date, NULL, limit_reference
    FROM guarantee_extract
    UNION ALL
    SELECT 'lc',
           CASE WHEN regexp_matches(cif_id, '^[0-9]+$') THEN regexp_replace(cif_id, '^0+([0-9])', '\1') ELSE cif_id END,
           TRY_CAST(CASE contract_ccy WHEN 'USD' THEN a * 26000 WHEN 'EUR' THEN a * 31000 ELSE a END AS DECIMAL(24,4)),
           NULL, NULL, credit_line
    FROM (SELECT *, CASE WHEN regexp_matches(os_lc_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(os_lc_amount) AS DECIMAL(24,4)) END AS a
          FROM lc_extract) l
),
classed AS (
    SELECT *, CASE WHEN length(reference) = 7 THEN substr(reference, 1, 4)
                   WHEN length(reference) = 9 THEN substr(reference, 3, 4) END AS product_code
    FROM coded
)
SELECT source, customer_id, amount, txn_date, branch, reference, product_code,
       CASE WHEN source IN ('overdraft', 'overdue', 'card') THEN 'revolving'
            WHEN product_code IN ('1000','1100','1200','1300','1400','1500','1600','1700','3000','3500','4000','4200','4600','4700','4800',
                                  '6000','6100','6200','6300','6400','6500','6600','6700','6800','6900','7000','7100','7200','7300','7400','7500') THEN 'revolving'
            WHEN product_code IN ('2000','2100','2200','2300','2400','2500','2600','2700','3100','3600','5000','5100','5200',
                                  '8000','8100','8200','8300','8400','8500','8600','8700','8800','8900','9000','9100','9200','9300','9400','9500','9700') THEN 'non_revolving'
            WHEN source = 'loan' THEN 'other'
            ELSE 'revolving' END AS class
FROM classed
WHERE source NOT IN ('overdraft', 'card') OR amount > 0
