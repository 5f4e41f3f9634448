-- with: product_classes
WITH loans AS (
    SELECT DISTINCT close_date, txn_date, co_code, limit_refference, ld_id,
           CASE WHEN regexp_matches(customer, '^[0-9]+$') THEN regexp_replace(customer, '^0+([0-9])', '\1') ELSE customer END AS customer_id,
           CASE WHEN regexp_matches(amount_lcy, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') THEN TRY_CAST(trim(amount_lcy) AS DECIMAL(24,4)) END AS amount
    FROM loan_archive
),
positions AS (
    SELECT close_date, ld_id, co_code AS branch, coalesce(p.class, 'other') AS class, coalesce(sum(amount), 0) AS balance
    FROM loans LEFT JOIN product_classes p
      ON p.code = CASE length(limit_refference) WHEN 7 THEN substr(limit_refference, 1, 4) WHEN 9 THEN substr(limit_refference, 3, 4) END
    GROUP BY ALL
),
closes AS (SELECT close_date, lag(close_date) OVER (ORDER BY close_date) AS previous FROM (SELECT DISTINCT close_date FROM loan_archive) c),
compared AS (
    SELECT coalesce(n.close_date, b.close_date) AS close_date, coalesce(n.branch, b.branch) AS branch, coalesce(n.class, b.class) AS class,
           b.balance AS before, n.balance AS after
    FROM (SELECT p.* FROM positions p JOIN closes c ON c.close_date = p.close_date AND c.previous IS NOT NULL) n
    FULL JOIN (SELECT p.* REPLACE (c.close_date AS close_date) FROM positions p JOIN closes c ON c.previous = p.close_date) b
      ON n.close_date = b.close_date AND n.ld_id IS NOT DISTINCT FROM b.ld_id AND n.branch IS NOT DISTINCT FROM b.branch AND n.class = b.class
)
SELECT close_date, branch, class,
       CAST(coalesce(sum(before), 0) AS DECIMAL(24,4)) AS opening,
       CAST(coalesce(sum(after) FILTER (WHERE before IS NULL), 0) AS DECIMAL(24,4)) AS new,
       CAST(coalesce(sum(after - before) FILTER (WHERE after > before), 0) AS DECIMAL(24,4)) AS increased,
       CAST(coalesce(sum(before - after) FILTER (WHERE after < before), 0) AS DECIMAL(24,4)) AS decreased,
       CAST(coalesce(sum(before) FILTER (WHERE after IS NULL), 0) AS DECIMAL(24,4)) AS ended,
       CAST(coalesce(sum(after), 0) AS DECIMAL(24,4)) AS closing
FROM compared GROUP BY ALL
