-- with: limit_exposure_report
SELECT r.customer_id, revolving_limit, non_revolving_limit, total_limit, limit_lines, newest_approval,
       funded_non_revolving, funded_revolving, guarantee_non_revolving, guarantee_revolving, lc_non_revolving, lc_revolving
FROM limit_exposure_report r
LEFT JOIN (SELECT CASE WHEN regexp_matches(liability_number, '^[0-9]+$')
                       THEN regexp_replace(liability_number, '^0+([0-9])', '\1') ELSE liability_number END AS customer_id,
                  count(*) AS limit_lines, max(approval_date) AS newest_approval
           FROM limit_extract GROUP BY 1) l ON l.customer_id IS NOT DISTINCT FROM r.customer_id
