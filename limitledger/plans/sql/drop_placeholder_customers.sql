WITH rows AS (
    SELECT 'loan' AS source, customer AS k, amount_lcy AS a, '0' AS token, 'zero' AS kind FROM loan_extract
    UNION ALL SELECT 'overdraft', customer, working_balance, '0', 'zero' FROM overdraft_extract
    UNION ALL SELECT 'overdue', customer, amount_lcy, '0', 'zero' FROM overdue_extract
    UNION ALL SELECT 'card', cif, current_bal, '0', 'zero' FROM card_extract
    UNION ALL SELECT 'lc', cif_id, os_lc_amount, 'null', 'null_text' FROM lc_extract
), keyed AS (
    SELECT source,
           CASE WHEN k IS NULL THEN 'missing'
                WHEN (CASE WHEN regexp_matches(k, '^[0-9]+$') THEN regexp_replace(k, '^0+([0-9])', '\1') ELSE k END) = token THEN kind
           END AS kind,
           CASE WHEN regexp_matches(a, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(a) AS DECIMAL(24,4)) END AS amount
    FROM rows
)
SELECT source, kind, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS amount
FROM keyed WHERE kind IS NOT NULL GROUP BY source, kind
