-- with: limit_summary
SELECT * FROM limit_summary
