-- Counted from the end, the first of two tiles takes the middle row of an odd number.
WITH bought AS (
    SELECT customer_id, course_id,
           ntile(2) OVER (PARTITION BY customer_id
                          ORDER BY purchase_date DESC NULLS FIRST, purchase_id DESC) = 1 AS is_late
    FROM purchases
)
SELECT customer_id, avg(rating) FILTER (NOT is_late) AS early_avg_rating,
       avg(rating) FILTER (is_late) AS late_avg_rating
FROM bought JOIN assessments USING (customer_id, course_id)
GROUP BY ALL HAVING count(rating) > 0
