SELECT 'joining_nulls' AS check_name, count(*) - count(joining_date) AS row_count FROM customers
UNION ALL
SELECT 'purchases_nulls', count(*) - count(customer_id || course_id || purchase_date || amount_paid)
FROM purchases
UNION ALL
SELECT 'logins_nulls', count(*) - count(customer_id || course_id || login_date || login_duration)
FROM logins
UNION ALL
SELECT 'assessments_nulls', count(*) - count(customer_id || course_id || completion_rate)
FROM assessments
UNION ALL
SELECT 'rating_nulls', count(*) - count(rating) FROM assessments
UNION ALL
SELECT 'completion_date_nulls', count(*) - count(completion_date) FROM assessments
