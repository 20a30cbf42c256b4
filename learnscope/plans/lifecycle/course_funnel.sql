WITH enrolments AS (
    SELECT customer_id, course_id, min(completion_date) - min(purchase_date) AS days,
           bool_or(studied) AS is_started,
           is_started AND count(completion_date) > 0 AS is_completed,
           is_completed AND count(rating) > 0 AS is_rated
    FROM purchases
    LEFT JOIN assessments USING (customer_id, course_id)
    LEFT JOIN (SELECT DISTINCT customer_id, course_id, true AS studied FROM logins)
        USING (customer_id, course_id)
    GROUP BY customer_id, course_id
)
SELECT course_id, count(customer_id) AS bought, count(*) FILTER (is_started) AS started,
       count(*) FILTER (is_completed) AS completed, count(*) FILTER (is_rated) AS rated,
       median(days) FILTER (is_completed AND days >= 0) AS median_days_to_complete
FROM courses LEFT JOIN enrolments USING (course_id) GROUP BY course_id
