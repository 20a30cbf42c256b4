-- Means pass through ten places, which turns a float near a half into the exact half.
SELECT course_id, course_name,
       avg(rating)::DECIMAL(18, 10)::DECIMAL(3, 2) AS avg_rating,
       avg(completion_rate)::DECIMAL(18, 10)::DECIMAL(3, 2) AS avg_completion_rate
FROM courses JOIN assessments USING (course_id)
WHERE rating IS NOT NULL
GROUP BY ALL
