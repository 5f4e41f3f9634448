-- with: balance_lines
SELECT statement_date, customer_id, class, CAST(sum(balance) AS DECIMAL(24,4)) AS balance
FROM (
    SELECT source, customer_id, class, statement_date,
           CASE WHEN count(*) = count(amount) THEN sum(amount) END AS balance
    FROM (SELECT *, CASE WHEN regexp_matches(txn_date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN CAST(try_strptime(regexp_extract(txn_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE)
                    END AS statement_date
          FROM balance_lines
          WHERE source IN ('loan', 'overdraft', 'overdue', 'card')) dated
    GROUP BY source, customer_id, class, statement_date
) parts
WHERE customer_id IS NOT NULL AND customer_id <> '0'
GROUP BY statement_date, customer_id, class
