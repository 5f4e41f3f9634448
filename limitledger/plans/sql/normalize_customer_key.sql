SELECT raw_key,
       CASE WHEN regexp_matches(raw_key, '^[0-9]+$') THEN regexp_replace(raw_key, '^0+([0-9])', '\1') ELSE raw_key END AS customer_id
FROM (SELECT liability_number AS raw_key FROM limit_extract UNION SELECT customer FROM loan_extract
      UNION SELECT customer FROM overdraft_extract UNION SELECT customer FROM overdue_extract
      UNION SELECT cif FROM card_extract UNION SELECT customer FROM guarantee_extract UNION SELECT cif_id FROM lc_extract) k
WHERE raw_key IS NOT NULL
