SELECT DISTINCT txn_date,
       CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
       co_code, limit_refference, ld_id,
       CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END AS amount
FROM loan_extract
