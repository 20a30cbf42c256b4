SELECT customer_id, course_id, login_id, NULL::VARCHAR AS purchase_id
FROM logins ANTI JOIN purchases USING (customer_id, course_id)
