-- with: limit_lines
-- Live lines of the three branches; cards of customers holding a live parent are removed.
SELECT c.*
FROM limit_lines c
WHERE c.live AND c.branch IS NOT NULL
  AND NOT (c.branch = 'card' AND EXISTS (
        SELECT 1 FROM limit_lines p
        WHERE p.live AND p.branch = 'parent' AND p.customer_id IS NOT DISTINCT FROM c.customer_id))
