-- with: balance_lines
-- Strict sum per source, customer and class: null as soon as one amount is null.
SELECT source, customer_id, class,
       CASE WHEN count(*) = count(amount) THEN sum(amount) END AS balance
FROM balance_lines
GROUP BY source, customer_id, class
