-- with: limit_utilisation
WITH e AS (
    SELECT CAST(exposure AS DOUBLE) AS x, row_number() OVER (ORDER BY exposure DESC, customer_id ASC NULLS LAST) AS r
    FROM limit_utilisation WHERE exposure > 0
), t AS (
    SELECT sum(x) AS total, sum(x * x) AS squares,
           sum(x) FILTER (WHERE r <= 1) AS t1, sum(x) FILTER (WHERE r <= 10) AS t10, sum(x) FILTER (WHERE r <= 100) AS t100
    FROM e
)
SELECT 'top_1_share' AS measure, CASE WHEN total > 0 THEN coalesce(t1, 0) / total END AS value FROM t
UNION ALL SELECT 'top_10_share', CASE WHEN total > 0 THEN coalesce(t10, 0) / total END FROM t
UNION ALL SELECT 'top_100_share', CASE WHEN total > 0 THEN coalesce(t100, 0) / total END FROM t
UNION ALL SELECT 'hhi', CASE WHEN total > 0 THEN squares / (total * total) END FROM t
