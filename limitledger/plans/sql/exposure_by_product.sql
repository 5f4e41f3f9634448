-- with: balance_lines
SELECT source, product_code, class, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,4)) AS balance
FROM balance_lines
WHERE source IN ('loan', 'guarantee', 'lc')
GROUP BY source, product_code, class
