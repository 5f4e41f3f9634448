SELECT md_id,
       CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
       currency, principal, remaining_vnd,
       CASE WHEN principal <> 0 THEN CAST(remaining_vnd AS DOUBLE) / CAST(principal AS DOUBLE) END AS implied_rate
FROM (SELECT *,
             CASE WHEN regexp_matches(principal_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(principal_amount) AS DECIMAL(24,4)) END AS principal,
             CASE WHEN regexp_matches(giatri_con_lai_quydoi, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(giatri_con_lai_quydoi) AS DECIMAL(24,4)) END AS remaining_vnd
      FROM guarantee_extract) g
WHERE currency IS NULL OR currency <> 'VND'
