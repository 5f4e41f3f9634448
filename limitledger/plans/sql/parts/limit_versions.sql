-- with: limit_candidates
-- The chosen version per branch, customer and family.
SELECT * EXCLUDE (version_rank)
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY branch, customer_id, family
               ORDER BY serial DESC, amount DESC NULLS LAST, available DESC NULLS LAST,
                        reducing_limit DESC NULLS LAST, expiry_date DESC NULLS LAST, limit_id DESC) AS version_rank
    FROM limit_candidates
) ranked
WHERE version_rank = 1
