-- with: limit_exposure_report
SELECT customer_id, class, limit_amount, funded, CAST(funded - limit_amount AS DECIMAL(24,4)) AS excess
FROM (
    SELECT customer_id, 'revolving' AS class, revolving_limit AS limit_amount,
           CAST(coalesce(funded_revolving, 0) AS DECIMAL(24,4)) AS funded FROM limit_exposure_report
    UNION ALL
    SELECT customer_id, 'non_revolving', non_revolving_limit,
           CAST(coalesce(funded_non_revolving, 0) AS DECIMAL(24,4)) FROM limit_exposure_report
) c
WHERE funded > limit_amount
