WITH seen AS (
    SELECT joining_date AS day FROM customers
    UNION SELECT purchase_date FROM purchases
    UNION SELECT completion_date FROM assessments
    UNION SELECT login_date FROM logins
)
SELECT date, date_trunc('month', date)::DATE AS month, strftime(date, '%Y-%m') AS year_month,
       strftime(date, '%Y-Q') || quarter(date) AS quarter
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM seen)
