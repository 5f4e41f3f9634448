SELECT reference,
       CASE WHEN length(reference) = 7 THEN substr(reference, 1, 4)
            WHEN length(reference) = 9 THEN substr(reference, 3, 4) END AS product_code
FROM (SELECT limit_refference AS reference FROM loan_extract UNION SELECT limit_refference FROM overdue_extract
      UNION SELECT limit_reference FROM guarantee_extract UNION SELECT credit_line FROM lc_extract) r
WHERE reference IS NOT NULL
