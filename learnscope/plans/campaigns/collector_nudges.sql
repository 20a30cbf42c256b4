WITH open AS (
    SELECT customer_id, course_id, coalesce(max(completion_rate), 0)::DECIMAL(3, 2) AS progress
    FROM purchases JOIN ${customer_segments} USING (customer_id)
    LEFT JOIN assessments USING (customer_id, course_id)
    WHERE segment = 'Collector' AND course_id IS NOT NULL
    GROUP BY ALL HAVING count(completion_date) = 0
)
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS open_courses, course_id, progress
FROM open
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY progress DESC, course_id) = 1
