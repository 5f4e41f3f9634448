-- Loan balances by maturity month and class: loans de-duplicated on six columns, each at the
-- latest real maturity date among its copies.
WITH typed AS (
    SELECT txn_date,
           CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
           co_code, limit_refference, ld_id,
           CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END AS amount,
           CASE WHEN regexp_matches(maturity_date, '^[0-9]{8}$') THEN CAST(try_strptime(maturity_date, '%Y%m%d') AS DATE) END AS maturity
    FROM loan_extract
), distinct_loans AS (
    SELECT txn_date, customer_id, co_code, limit_refference, ld_id, amount, max(maturity) AS maturity
    FROM typed
    GROUP BY txn_date, customer_id, co_code, limit_refference, ld_id, amount
), coded AS (
    SELECT coalesce(strftime(maturity, '%Y%m'), 'none') AS maturity_month, amount,
           CASE WHEN length(limit_refference) = 7 THEN substr(limit_refference, 1, 4)
                WHEN length(limit_refference) = 9 THEN substr(limit_refference, 3, 4) END AS product_code
    FROM distinct_loans
)
SELECT maturity_month,
       CASE WHEN product_code IN ('1000','1100','1200','1300','1400','1500','1600','1700','3000','3500','4000','4200','4600','4700','4800',
                                  '6000','6100','6200','6300','6400','6500','6600','6700','6800','6900','7000','7100','7200','7300','7400','7500') THEN 'revolving'
            WHEN product_code IN ('2000','2100','2200','2300','2400','2500','2600','2700','3100','3600','5000','5100','5200',
                                  '8000','8100','8200','8300','8400','8500','8600','8700','8800','8900','9000','9100','9200','9300','9400','9500','9700') THEN 'non_revolving'
            ELSE 'other' END AS class,
       count(*) AS loans,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS balance,
       count(*) - count(amount) AS unreadable
FROM coded
GROUP BY ALL
