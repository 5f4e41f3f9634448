WITH rows AS (
    SELECT 'limit_extract' AS table_name, txn_date AS raw_date, limit_id AS contract FROM limit_extract
    UNION ALL SELECT 'loan_extract', txn_date, ld_id FROM loan_extract
    UNION ALL SELECT 'overdraft_extract', mov_date, so_taikhoan FROM overdraft_extract
    UNION ALL SELECT 'overdue_extract', txn_date, ld_id FROM overdue_extract
    UNION ALL SELECT 'card_extract', txn_date, visa_contract FROM card_extract
    UNION ALL SELECT 'guarantee_extract', txn_date, md_id FROM guarantee_extract
), dated AS (
    SELECT table_name, contract,
           CASE WHEN regexp_matches(raw_date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(regexp_extract(raw_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE)
           END AS statement_date
    FROM rows
), latest AS (
    SELECT table_name, max(statement_date) AS latest_date FROM dated GROUP BY table_name
)
SELECT d.table_name, d.statement_date, count(*) AS rows, count(DISTINCT d.contract) AS contracts,
       count(DISTINCT d.contract) FILTER (WHERE EXISTS (
           SELECT 1 FROM dated x WHERE x.table_name = d.table_name AND x.contract = d.contract
             AND x.statement_date = l.latest_date)) AS resent
FROM dated d JOIN latest l ON l.table_name = d.table_name
WHERE d.statement_date IS NOT NULL AND d.statement_date < l.latest_date
GROUP BY d.table_name, d.statement_date
