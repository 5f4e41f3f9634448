-- with: limit_exposure_report, limit_summary
SELECT r.customer_id, r.total_limit, s.total_available
FROM limit_exposure_report r JOIN limit_summary s ON s.customer_id IS NOT DISTINCT FROM r.customer_id
WHERE r.total_limit > 0
  AND coalesce(funded_non_revolving, 0) = 0 AND coalesce(funded_revolving, 0) = 0
  AND coalesce(guarantee_non_revolving, 0) = 0 AND coalesce(guarantee_revolving, 0) = 0
  AND coalesce(lc_non_revolving, 0) = 0 AND coalesce(lc_revolving, 0) = 0
