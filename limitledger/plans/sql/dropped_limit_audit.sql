-- with: limit_lines
WITH tagged AS (
    SELECT l.*,
           CASE WHEN length(limit_id) <> 21 THEN 'malformed_id'
                WHEN fits IS NULL THEN 'no_branch'
                WHEN branch IS NULL THEN 'batch_excluded'
                WHEN NOT live THEN 'not_live'
                WHEN branch = 'card' AND EXISTS (
                     SELECT 1 FROM limit_lines p WHERE p.live AND p.branch = 'parent'
                       AND p.customer_id IS NOT DISTINCT FROM l.customer_id) THEN 'card_under_parent'
           END AS reason
    FROM limit_lines l
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY branch, customer_id, family
               ORDER BY serial DESC, amount DESC NULLS LAST, available DESC NULLS LAST,
                        reducing_limit DESC NULLS LAST, expiry_date DESC NULLS LAST, limit_id DESC) AS version_rank
    FROM tagged WHERE reason IS NULL
)
SELECT limit_id, customer_id, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT limit_id, customer_id, 'older_version' FROM ranked WHERE version_rank > 1
