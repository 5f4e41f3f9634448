WITH rows AS (
    SELECT 'loan' AS source, customer AS k, limit_refference AS reference, amount_lcy AS a, NULL AS currency, NULL AS fixed_class FROM loan_extract
    UNION ALL SELECT 'overdraft', customer, NULL, working_balance, NULL, 'revolving' FROM overdraft_extract
    UNION ALL SELECT 'overdue', customer, limit_refference, amount_lcy, NULL, 'revolving' FROM overdue_extract
    UNION ALL SELECT 'card', cif, NULL, current_bal, NULL, 'revolving' FROM card_extract
    UNION ALL SELECT 'guarantee', customer, limit_reference, giatri_con_lai_quydoi, currency, NULL FROM guarantee_extract
    UNION ALL SELECT 'lc', cif_id, credit_line, os_lc_amount, contract_ccy, NULL FROM lc_extract
)
SELECT source,
       CASE WHEN regexp_matches(k, '^[0-9]+$') THEN regexp_replace(k, '^0+([0-9])', '\1') ELSE k END AS customer_id,
       reference,
       CASE WHEN regexp_matches(a, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(a) AS DECIMAL(24,4)) END AS amount,
       currency, fixed_class
FROM rows
