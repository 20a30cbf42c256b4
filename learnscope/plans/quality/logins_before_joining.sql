SELECT login_date, joining_date, customer_id
FROM logins JOIN customers USING (customer_id)
WHERE login_date < joining_date
