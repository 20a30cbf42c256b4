WITH visits AS ${study_days},
days AS (
    SELECT unnest(generate_series(min(login_date), max(login_date), INTERVAL 1 DAY))::DATE AS day
    FROM visits
)
SELECT day, count(DISTINCT customer_id) FILTER (login_date = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (login_date > day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM days LEFT JOIN visits ON login_date BETWEEN day - 29 AND day
GROUP BY day
