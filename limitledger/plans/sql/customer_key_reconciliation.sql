-- with: limit_summary
WITH keys AS (
    SELECT 'limit_extract' AS table_name, liability_number AS raw_key FROM limit_extract
    UNION ALL SELECT 'loan_extract', customer FROM loan_extract
    UNION ALL SELECT 'overdraft_extract', customer FROM overdraft_extract
    UNION ALL SELECT 'overdue_extract', customer FROM overdue_extract
    UNION ALL SELECT 'card_extract', cif FROM card_extract
    UNION ALL SELECT 'guarantee_extract', customer FROM guarantee_extract
    UNION ALL SELECT 'lc_extract', cif_id FROM lc_extract
), counted AS (
    SELECT table_name, raw_key,
           CASE WHEN regexp_matches(raw_key, '^[0-9]+$') THEN regexp_replace(raw_key, '^0+([0-9])', '\1') ELSE raw_key END AS customer_id,
           count(*) AS rows
    FROM keys WHERE raw_key IS NOT NULL GROUP BY table_name, raw_key
)
SELECT table_name, raw_key, customer_id, rows,
       EXISTS (SELECT 1 FROM limit_summary s WHERE s.customer_id = c.customer_id) AS in_summary
FROM counted c
WHERE customer_id <> raw_key OR customer_id IN ('0', 'null')
