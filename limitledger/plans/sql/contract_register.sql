-- with: statement_rows, product_classes
WITH dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(txn_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE) AS statement_date
    FROM statement_rows
),
latest AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY source, contract_id ORDER BY statement_date DESC NULLS LAST, amount DESC NULLS LAST,
                               customer_id DESC NULLS LAST, branch DESC NULLS LAST, reference DESC NULLS LAST) = 1
),
counted AS (
    SELECT source, contract_id, count(*) AS deliveries,
           coalesce(sum(amount) FILTER (WHERE copy = 1 AND (source NOT IN ('overdraft', 'card') OR amount > 0)), 0) AS reported
    FROM statement_rows GROUP BY ALL
)
SELECT source, contract_id, statement_date, customer_id, branch, product_code,
       coalesce(p.class, CASE source WHEN 'loan' THEN 'other' ELSE 'revolving' END) AS class,
       CASE WHEN source IN ('overdraft', 'card') AND amount < 0 THEN 0 ELSE amount END AS balance,
       deliveries, CAST(reported AS DECIMAL(24,4)) AS reported
FROM latest JOIN counted USING (source, contract_id) LEFT JOIN product_classes p ON p.code = product_code
