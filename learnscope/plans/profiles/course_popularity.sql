WITH titles AS (
    SELECT course_name, course_category, count(*) AS course_total_purchases
    FROM courses JOIN purchases USING (course_id) GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM titles AS other
           WHERE other.course_total_purchases > titles.course_total_purchases)::INT AS rank
FROM titles
