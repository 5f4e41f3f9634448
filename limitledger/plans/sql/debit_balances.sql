SELECT source, account, customer_id, debt FROM (
    SELECT 'overdraft' AS source, so_taikhoan AS account,
           CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
           -(CASE WHEN regexp_matches(working_balance, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(working_balance) AS DECIMAL(24,4)) END) AS debt
    FROM overdraft_extract
    UNION ALL
    SELECT 'card', visa_contract,
           CASE WHEN regexp_matches(cif, '^[0-9]+$') THEN regexp_replace(cif, '^0+([0-9])', '\1') ELSE cif END,
           -(CASE WHEN regexp_matches(current_bal, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(current_bal) AS DECIMAL(24,4)) END)
    FROM card_extract
) d WHERE debt > 0
