-- with: limit_candidates
WITH top AS (
    SELECT * FROM limit_candidates c
    WHERE serial = (SELECT max(serial) FROM limit_candidates m
                    WHERE m.branch = c.branch AND m.family IS NOT DISTINCT FROM c.family
                      AND m.customer_id IS NOT DISTINCT FROM c.customer_id)
)
SELECT branch, customer_id, family, serial,
       count(DISTINCT (amount, available, reducing_limit)) AS versions, count(*) AS rows
FROM top
GROUP BY branch, customer_id, family, serial
HAVING count(DISTINCT (amount, available, reducing_limit)) > 1
