SELECT customer_id, login_date AS last_login_date,
       lead(login_date) OVER (PARTITION BY customer_id ORDER BY login_date) AS returned_on,
       (coalesce(returned_on, max(login_date) OVER ()) - login_date)::INT AS silent_days
FROM ${study_days}
QUALIFY silent_days > 30
