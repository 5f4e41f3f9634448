-- Every row of the six extracts, nothing left out: keys normalised, amounts in dong with debts
-- positive, and ``copy`` numbering the loan rows that are equal in their six columns.
WITH given AS (
    SELECT 'loan' AS source, ld_id AS contract_id, txn_date, customer AS customer_key, co_code AS branch,
           limit_refference AS reference, amount_lcy AS amount_text, 1 AS factor FROM loan_extract
    UNION ALL SELECT 'overdraft', so_taikhoan, mov_date, customer, co_code, NULL, working_balance, -1 FROM overdraft_extract
    UNION ALL SELECT 'overdue', ld_id, txn_date, customer, co_code, NULL, amount_lcy, 1 FROM overdue_extract
    UNION ALL SELECT 'card', visa_contract, txn_date, cif, branch_code_t24, NULL, current_bal, -1 FROM card_extract
    UNION ALL SELECT 'guarantee', md_id, txn_date, customer, NULL, limit_reference, giatri_con_lai_quydoi, 1 FROM guarantee_extract
    UNION ALL SELECT 'lc', lc_number, NULL, cif_id, NULL, credit_line, os_lc_amount,
                     CASE contract_ccy WHEN 'USD' THEN 26000 WHEN 'EUR' THEN 31000 ELSE 1 END FROM lc_extract
),
typed AS (
    SELECT source, contract_id, txn_date, branch, reference,
           CASE WHEN regexp_matches(customer_key, '^[0-9]+$') THEN regexp_replace(customer_key, '^0+([0-9])', '\1') ELSE customer_key END AS customer_id,
           TRY_CAST(factor * CASE WHEN regexp_matches(amount_text, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                                  THEN TRY_CAST(trim(amount_text) AS DECIMAL(24,4)) END AS DECIMAL(24,4)) AS amount
    FROM given
)
SELECT *, CASE WHEN source = 'loan'
               THEN row_number() OVER (PARTITION BY source, txn_date, customer_id, branch, reference, contract_id, amount) ELSE 1 END AS copy,
       CASE length(reference) WHEN 7 THEN substr(reference, 1, 4) WHEN 9 THEN substr(reference, 3, 4) END AS product_code
FROM typed
