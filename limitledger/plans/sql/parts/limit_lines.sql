-- Every limit line decoded: typed amounts, codes by end-relative positions, normalised
-- customer, liveness on its own statement date and its branch.
SELECT *,
       coalesce(amount > 0 AND expiry_date >= statement_ymd, false) AS live,
       CASE WHEN fits = 'child' AND (date_time IS NULL OR date_time = '20250830') THEN NULL ELSE fits END AS branch,
       CASE WHEN fits = 'parent' THEN parent_code ELSE child_code END AS family
FROM (
    SELECT *,
           CASE WHEN parent_code <> '000' AND child_code = '0000' THEN 'parent'
                WHEN parent_code = '000' AND child_code IN ('0100', '4200') THEN 'card'
                WHEN parent_code = '000'
                     AND child_code NOT IN ('0000', '0100', '4200', '8000', '9700', '5900', '5999') THEN 'child'
           END AS fits
    FROM (
        SELECT limit_id, liability_number, txn_date, expiry_date, reducing_limit, date_time,
               CASE WHEN length(limit_id) - 18 > 0 THEN substr(limit_id, 12, length(limit_id) - 18) ELSE '' END AS parent_code,
               CASE WHEN length(limit_id) - 17 > 0 THEN substr(limit_id, 15, length(limit_id) - 17) ELSE '' END AS child_code,
               CASE WHEN length(limit_id) - 19 > 0 THEN substr(limit_id, 20) ELSE '' END AS serial,
               strftime(CASE WHEN regexp_matches(txn_date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN CAST(try_strptime(regexp_extract(txn_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE)
                        END, '%Y%m%d') AS statement_ymd,
               CASE WHEN regexp_matches(internal_amount, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                    THEN TRY_CAST(trim(internal_amount) AS DECIMAL(24,4)) END AS amount,
               CASE WHEN regexp_matches(avail_amt, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
                    THEN TRY_CAST(trim(avail_amt) AS DECIMAL(24,4)) END AS available,
               CASE WHEN regexp_matches(liability_number, '^[0-9]+$')
                    THEN regexp_replace(liability_number, '^0+([0-9])', '\1') ELSE liability_number END AS customer_id
        FROM limit_extract
    ) coded
) branched
