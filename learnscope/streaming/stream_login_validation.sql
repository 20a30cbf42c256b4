SELECT DISTINCT login_id,
       customer_id || course_id || login_date || login_duration IS NULL AS has_null,
       (login_date < joining_date) IS TRUE AS before_joining,
       purchase_id IS NULL AS orphan
FROM logins LEFT JOIN customers USING (customer_id)
LEFT JOIN purchases USING (customer_id, course_id)
WHERE has_null OR before_joining OR orphan
