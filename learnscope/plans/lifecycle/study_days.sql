SELECT DISTINCT customer_id, login_date FROM logins
WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
