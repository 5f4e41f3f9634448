-- with: limit_versions
SELECT branch, CASE WHEN regexp_matches(expiry_date, '^[0-9]{8}$') THEN substr(expiry_date, 1, 6) ELSE 'none' END AS expiry_month,
       count(*) AS limits, CAST(sum(amount) AS DECIMAL(24,4)) AS amount
FROM limit_versions
GROUP BY ALL
