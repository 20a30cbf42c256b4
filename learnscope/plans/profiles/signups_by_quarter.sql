SELECT strftime(joining_date, '%Y-Q') || quarter(joining_date) AS quarter, count(*) AS new_customers
FROM customers GROUP BY ALL
