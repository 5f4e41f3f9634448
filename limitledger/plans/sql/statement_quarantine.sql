WITH rows AS (
    SELECT 'limit_extract' AS table_name, limit_id AS row_id, txn_date AS raw_date, liability_number AS raw_key, internal_amount AS raw_amount FROM limit_extract
    UNION ALL SELECT 'loan_extract', ld_id, txn_date, customer, amount_lcy FROM loan_extract
    UNION ALL SELECT 'overdraft_extract', so_taikhoan, mov_date, customer, working_balance FROM overdraft_extract
    UNION ALL SELECT 'overdue_extract', ld_id, txn_date, customer, amount_lcy FROM overdue_extract
    UNION ALL SELECT 'card_extract', visa_contract, txn_date, cif, current_bal FROM card_extract
    UNION ALL SELECT 'guarantee_extract', md_id, txn_date, customer, giatri_con_lai_quydoi FROM guarantee_extract
    UNION ALL SELECT 'lc_extract', lc_number, NULL, cif_id, os_lc_amount FROM lc_extract
), checked AS (
    SELECT *,
           CASE WHEN table_name <> 'lc_extract' AND (
                     NOT coalesce(regexp_matches(raw_date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), false)
                     OR try_strptime(regexp_extract(raw_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') IS NULL) THEN 'date'
                WHEN raw_key IS NULL
                     OR (CASE WHEN regexp_matches(raw_key, '^[0-9]+$') THEN regexp_replace(raw_key, '^0+([0-9])', '\1') ELSE raw_key END) IN ('0', 'null') THEN 'customer'
                WHEN NOT coalesce(regexp_matches(raw_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$'), false)
                     OR TRY_CAST(trim(raw_amount) AS DECIMAL(24,4)) IS NULL THEN 'amount'
           END AS reason
    FROM rows
)
SELECT table_name, row_id, raw_date, raw_key, raw_amount, reason FROM checked WHERE reason IS NOT NULL
