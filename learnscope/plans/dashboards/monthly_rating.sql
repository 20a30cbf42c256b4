WITH rated AS (
    SELECT date_trunc('month', completion_date)::DATE AS month, rating FROM assessments
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM rated
)
SELECT month, count(rating) AS ratings, avg(rating) AS average_rating,
       lag(avg(rating)) OVER (ORDER BY month) AS previous_month_average_rating
FROM months LEFT JOIN rated USING (month) GROUP BY month
