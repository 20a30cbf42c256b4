SELECT quarter, count(*) FILTER (n = 1) AS new_customers,
       nullif(count(*) FILTER (n > 1), 0) AS returning_customers,
       new_customers / count(*) AS new_share, returning_customers / count(*) AS returning_share
FROM (SELECT quarter, count(*) AS n FROM ${sales} GROUP BY quarter, customer_id)
WHERE quarter IS NOT NULL GROUP BY quarter
