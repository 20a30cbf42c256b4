WITH visits AS (
    SELECT DISTINCT *, date_trunc('month', login_date)::DATE AS month FROM logins
    WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
), months AS (
    SELECT month, count(login_id) AS sessions, avg(login_duration) AS avg_duration,
           list_distinct(list(customer_id)) AS learners
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM visits)
    LEFT JOIN visits USING (month) GROUP BY month
), starts AS (
    SELECT month, count(*) AS starters
    FROM (SELECT min(month) AS month FROM visits GROUP BY customer_id) GROUP BY month
)
SELECT month, sessions, avg_duration, len(learners) AS active, coalesce(starters, 0) AS first_time,
       len(list_intersect(learners, earlier)) AS retained,
       active - first_time - retained AS came_back, len(earlier) - retained AS fell_silent
FROM (SELECT *, lag(learners, 1, []) OVER (ORDER BY month) AS earlier FROM months)
LEFT JOIN starts USING (month)
