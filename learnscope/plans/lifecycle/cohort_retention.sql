WITH events AS (
    SELECT customer_id, joining_date AS day, 'join' AS kind FROM customers
    UNION ALL SELECT customer_id, login_date, 'study' FROM logins
    UNION ALL SELECT customer_id, purchase_date, 'buy' FROM purchases
), members AS (
    SELECT customer_id, date_trunc('month', joining_date)::DATE AS cohort_month FROM customers
), cells AS (
    SELECT cohort_month,
           unnest(range(date_diff('month', cohort_month, (SELECT max(day) FROM events)) + 1))::INT
               AS months_since,
           cohort_size
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
), seen AS (
    SELECT *, date_diff('month', cohort_month, day) AS months_since
    FROM events JOIN members USING (customer_id)
)
SELECT cells.*, count(DISTINCT customer_id) FILTER (kind = 'study') AS learners,
       count(DISTINCT customer_id) FILTER (kind = 'buy') AS buyers,
       learners / cohort_size AS learner_rate, buyers / cohort_size AS buyer_rate
FROM cells LEFT JOIN seen USING (cohort_month, months_since)
GROUP BY cells.cohort_month, cells.months_since, cohort_size
