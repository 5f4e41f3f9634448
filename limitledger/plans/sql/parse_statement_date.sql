SELECT raw_date, statement_date, strftime(statement_date, '%Y%m%d') AS statement_ymd
FROM (
    SELECT raw_date,
           CASE WHEN regexp_matches(raw_date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(regexp_extract(raw_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE)
           END AS statement_date
    FROM (SELECT txn_date AS raw_date FROM limit_extract UNION SELECT txn_date FROM loan_extract
          UNION SELECT mov_date FROM overdraft_extract UNION SELECT txn_date FROM overdue_extract
          UNION SELECT txn_date FROM card_extract UNION SELECT txn_date FROM guarantee_extract) d
    WHERE raw_date IS NOT NULL
) p
