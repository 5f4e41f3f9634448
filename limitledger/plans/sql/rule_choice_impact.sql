-- with: statement_rows, product_classes, limit_summary, limit_versions
WITH read_both_ways AS (
    SELECT *, CASE WHEN regexp_matches(reference, '^ *[0-9]+(\.[0-9]*)? *$')
                   THEN regexp_replace(regexp_replace(regexp_replace(trim(reference), '^0+([0-9])', '\1'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
                   ELSE reference END AS number
    FROM statement_rows
    WHERE copy = 1 AND (source NOT IN ('overdraft', 'card') OR amount > 0)
      AND (source = 'guarantee' OR customer_id <> CASE source WHEN 'lc' THEN 'null' ELSE '0' END)
),
readings AS (
    SELECT 'standing' AS rule, * FROM read_both_ways
    UNION ALL SELECT 'skip_unreadable', * FROM read_both_ways WHERE amount IS NOT NULL
    UNION ALL SELECT 'numeric_reference', * REPLACE (CASE length(number) WHEN 7 THEN substr(number, 1, 4) WHEN 9 THEN substr(number, 3, 4) END AS product_code)
    FROM read_both_ways
),
source_totals AS (
    SELECT rule, source, customer_id, coalesce(p.class, CASE source WHEN 'loan' THEN 'other' ELSE 'revolving' END) AS class,
           CASE WHEN count(*) = count(amount) THEN sum(amount) END AS balance
    FROM readings LEFT JOIN product_classes p ON p.code = product_code
    GROUP BY ALL
),
measures AS (
    SELECT rule, customer_id, CASE WHEN source IN ('guarantee', 'lc') THEN source ELSE 'funded' END || '_' || class AS measure, sum(balance) AS balance
    FROM source_totals WHERE class <> 'other' GROUP BY ALL
),
parents AS (
    SELECT customer_id,
           CASE WHEN bool_and(coalesce(reducing_limit = 'N' AND available IS NOT NULL, false)) THEN greatest(0, sum(available)) ELSE 0 END AS standing,
           greatest(0, coalesce(sum(available) FILTER (WHERE reducing_limit = 'N'), 0)) AS additive
    FROM limit_versions WHERE branch = 'parent' GROUP BY customer_id
),
compared AS (
    SELECT s.customer_id, r.rule, m.measure,
           (SELECT balance FROM measures x WHERE x.rule = 'standing' AND x.measure = m.measure AND x.customer_id IS NOT DISTINCT FROM s.customer_id) AS standing_value,
           (SELECT balance FROM measures x WHERE x.rule = r.rule AND x.measure = m.measure AND x.customer_id IS NOT DISTINCT FROM s.customer_id) AS alternative_value
    FROM limit_summary s, (VALUES ('skip_unreadable'), ('numeric_reference')) r(rule), (SELECT DISTINCT measure FROM measures) m
    UNION ALL
    SELECT s.customer_id, 'additive_availability', 'revolving_available', s.revolving_available, s.revolving_available - p.standing + p.additive
    FROM limit_summary s JOIN parents p ON p.customer_id IS NOT DISTINCT FROM s.customer_id
)
SELECT customer_id, rule, measure, CAST(standing_value AS DECIMAL(24,4)) AS standing_value, CAST(alternative_value AS DECIMAL(24,4)) AS alternative_value
FROM compared WHERE standing_value IS DISTINCT FROM alternative_value
