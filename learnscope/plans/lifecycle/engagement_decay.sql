WITH credited AS (
    SELECT login_id, customer_id, login_duration,
           (min(login_date - purchase_date) // 7)::INT AS week
    FROM logins JOIN purchases USING (customer_id, course_id)
    WHERE purchase_date <= login_date GROUP BY ALL
)
SELECT segment, week, count(*) AS sessions, count(DISTINCT customer_id) AS learners,
       avg(login_duration) AS avg_duration
FROM credited JOIN ${customer_segments} USING (customer_id) GROUP BY ALL
