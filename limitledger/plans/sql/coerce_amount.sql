SELECT raw_amount,
       CASE WHEN regexp_matches(raw_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(raw_amount) AS DECIMAL(24,4)) END AS amount
FROM (SELECT internal_amount AS raw_amount FROM limit_extract UNION SELECT avail_amt FROM limit_extract
      UNION SELECT amount_lcy FROM loan_extract UNION SELECT amount_lcy FROM overdue_extract
      UNION SELECT working_balance FROM overdraft_extract UNION SELECT current_bal FROM card_extract
      UNION SELECT giatri_con_lai_quydoi FROM guarantee_extract UNION SELECT os_lc_amount FROM lc_extract) a
WHERE raw_amount IS NOT NULL
