-- with: limit_utilisation
SELECT CAST(rank AS INTEGER) AS rank, customer_id, exposure, total_limit
FROM (SELECT *, row_number() OVER (ORDER BY exposure DESC, customer_id ASC NULLS LAST) AS rank FROM limit_utilisation) r
WHERE rank <= 100
