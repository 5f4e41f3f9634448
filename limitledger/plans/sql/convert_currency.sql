SELECT lc_number, contract_ccy, os_lc_amount,
       TRY_CAST(CASE contract_ccy WHEN 'USD' THEN a * 26000 WHEN 'EUR' THEN a * 31000 ELSE a END AS DECIMAL(24,4)) AS amount_vnd
FROM (SELECT *, CASE WHEN regexp_matches(os_lc_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(os_lc_amount) AS DECIMAL(24,4)) END AS a
      FROM lc_extract) l
