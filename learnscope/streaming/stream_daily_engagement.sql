SELECT login_date, course_id, count(*) AS sessions, count(DISTINCT customer_id) AS learners,
       sum(login_duration)::BIGINT AS total_minutes
FROM (SELECT DISTINCT * FROM logins) WHERE login_date IS NOT NULL GROUP BY ALL
