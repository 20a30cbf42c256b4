SELECT purchase_id, count(DISTINCT login_id) AS sessions, min(login_date) AS first_login_date,
       min(login_date - purchase_date)::INT AS days_to_start
FROM purchases AS p
LEFT JOIN logins AS l ON l.customer_id = p.customer_id AND l.course_id = p.course_id
                     AND login_date - purchase_date BETWEEN 0 AND 180
GROUP BY purchase_id
