WITH sessions AS (
    SELECT customer_id,
           login_duration / nullif(avg(login_duration) OVER (PARTITION BY course_id), 0) AS ratio
    FROM logins WHERE course_id IS NOT NULL
)
SELECT customer_id, count(*) AS total_sessions,
       avg(ratio)::DECIMAL(30, 10)::DECIMAL(18, 2) AS engagement_ratio
FROM sessions GROUP BY ALL
