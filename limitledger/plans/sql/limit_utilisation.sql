-- with: limit_exposure_report
SELECT customer_id, total_limit, exposure,
       CASE WHEN total_limit <> 0 THEN CAST(exposure AS DOUBLE) / CAST(total_limit AS DOUBLE) END AS utilisation,
       CAST(total_limit - exposure AS DECIMAL(24,4)) AS headroom
FROM (SELECT *, CAST(coalesce(funded_non_revolving, 0) + coalesce(funded_revolving, 0) + coalesce(guarantee_non_revolving, 0)
                     + coalesce(guarantee_revolving, 0) + coalesce(lc_non_revolving, 0) + coalesce(lc_revolving, 0) AS DECIMAL(24,4)) AS exposure
      FROM limit_exposure_report) r
